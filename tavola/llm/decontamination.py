"""Benchmark decontamination: find and remove passages of test items in training documents.

Every run of ``WINDOW`` consecutive item words is a window; an item with fewer words is one
window. Document words are scanned in the JVM in three steps, each over what the last one
leaves: words that are the longest of some window, runs round them whose signature is that of
a window (both looked up in bitmaps of fixed size), and a hash join that compares the run
word for word with the windows.

Words are runs of ASCII digits and letters and of characters beyond ASCII, with A-Z as a-z.

Defined results: null or wordless texts have no words and no hits; items without words have
no window; each row of ``documents`` gets its own result, repeated or not. Other columns are
ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import table

WINDOW = 10
BITMAP_BITS = 1 << 18
# Windows up to this many are sent to every executor (about 100 bytes each); more are shuffled.
BROADCAST_WINDOWS = 500_000
_CANDIDATES = "array<struct<start:int,length:int,ngram:string>>"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN + "+"), "")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _lower(text: Column) -> Column:
    """All letters lower-cased alike: a sigma looks the same at the end of a word and inside it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _signature(words: Column, start: Column, length: int) -> Column:
    """Bitmap place of the window of fully lower-cased words: its first, middle and last word."""
    return F.pmod(F.hash(*[F.get(words, start + offset) for offset in (0, length // 2, length - 1)]), F.lit(BITMAP_BITS))


def _anchor(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BITMAP_BITS))


def _bitmap(places: DataFrame) -> Column:
    """The places (column ``place``) as an array literal of 64-bit numbers; its size is fixed."""
    packed = places.groupBy(F.shiftright("place", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits"))
    bits = ["0"] * (BITMAP_BITS // 64)
    for row in packed.collect():
        bits[row["slot"]] = str(row["bits"])
    return F.split(F.lit(",".join(bits)), ",").cast("array<bigint>")


def _is_set(bitmap: Column, place: Column) -> Column:
    return F.getbit(F.get(bitmap, F.shiftright(place, 6)), place % 64) == 1


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(length, ngram, items): each distinct window of the items' words and the ids it occurs in."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             _words(_ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(window), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (words.select("item_id", length.alias("length"), F.explode(F.transform(
                starts, lambda i: F.array_join(F.slice("words", i, length), " "))).alias("ngram"))
            .groupBy("length", "ngram").agg(F.collect_set("item_id").alias("items")))


def _filters(windows: DataFrame, length: int) -> tuple[Column, Column]:
    """Bitmaps of the windows of one length: their longest words, and their signatures."""
    words = windows.where(F.col("length") == length).select(F.split(_lower(F.col("ngram")), " ").alias("words"))
    longest = F.array_max(F.transform("words", lambda word: F.struct(F.length(word), word.alias("word"))))["word"]
    return (_bitmap(words.select(_anchor(longest).alias("place"))),
            _bitmap(words.select(_signature(F.col("words"), F.lit(0), length).alias("place"))))


def _candidates(text: Column, words: Column, length: int, anchors: Column, signatures: Column) -> Column:
    """Array of (start, length, ngram) of the text's runs of words that pass both filters."""

    def runs_round(places: Column) -> Column:
        last = F.size(words) - length
        starts = F.array_distinct(F.flatten(F.transform(places, lambda place: F.when(last >= 0, F.sequence(
            F.greatest(place - (length - 1), F.lit(0)), F.greatest(place - (length - 1), F.lit(0), F.least(place, last)))))))
        return F.when((F.size(places) > 0) & (last >= 0), F.filter(starts, lambda start: (start <= last) & _is_set(signatures, _signature(words, start, length))))

    def spelled_out(starts: Column) -> Column:
        ngrams = _let(_words(_ascii_lower(text)), lambda exact: F.transform(starts, lambda start: F.struct(
            start.alias("start"), F.lit(length).alias("length"),
            F.array_join(F.slice(exact, start + 1, F.lit(length)), " ").alias("ngram"))))
        return F.when(F.size(starts) > 0, ngrams)

    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _is_set(anchors, _anchor(F.get(words, i))))
    found = _let(_let(F.when(F.size(words) > 0, places), runs_round), spelled_out)
    return F.coalesce(found, F.array().cast(_CANDIDATES))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, spans (start and end of each hit), and the items hit."""
    windows = item_windows(benchmark, window).cache()
    small = windows.count() <= BROADCAST_WINDOWS
    lengths = [row["length"] for row in windows.select("length").distinct().collect()]
    candidates = [_candidates(F.col("text"), F.col("words"), length, *_filters(windows, length)) for length in lengths]
    scanned = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
               .withColumn("words", _words(_lower(F.col("text"))))
               .select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                       F.concat(F.array().cast(_CANDIDATES), *candidates).alias("candidates"))
               .select("row", "doc_id", "n_words", F.explode_outer("candidates").alias("at"))
               .select("row", "doc_id", "n_words", "at.*"))
    hits = scanned.join(F.broadcast(windows) if small else windows, ["length", "ngram"], "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    return (hits.groupBy("row", "doc_id", "n_words")
            .agg(F.array_sort(F.collect_set(span)).alias("spans"), F.collect_set("items").alias("items"))
            .select("doc_id", "n_words", "spans", F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted spans."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached"))
    return F.aggregate(spans, zero, lambda so_far, span: F.struct(
        (so_far.n + span.end - F.greatest(span.start, F.least(so_far.reached, span.end))).alias("n"),
        F.greatest(so_far.reached, span.end).alias("reached")), lambda so_far: so_far.n)


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words hit, items hit, a digest of their ids, and whether any hit."""
    found = contamination(documents, benchmark, window)
    return found.select(
        "doc_id", "n_words", _covered(F.col("spans")).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def contamination_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of each."""
    return contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns kept, that hold no window of any item."""
    hit = contamination(documents, benchmark, window).where(F.size("spans") > 0).select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti").select(documents.columns)


def without_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents (unique doc_id), with the words of every hit cut from their texts."""
    spans = contamination(documents, benchmark, window).where(F.size("spans") > 0).select("doc_id", "spans")
    text = F.col("document.text")
    pieces = F.regexp_extract_all(text, F.lit(f"({_WORD}+{_BETWEEN}*)"), 1)
    kept = F.filter(pieces, lambda piece, i: ~F.exists("spans", lambda span: (i >= span.start) & (i < span.end)))
    cut = F.col("document").withField("text", F.when(F.col("spans").isNull(), text).otherwise(F.array_join(kept, "")))
    whole = documents.select("doc_id", F.struct("*").alias("document")).join(spans, "doc_id", "left")
    return whole.select(cut.alias("document")).select("document.*")
