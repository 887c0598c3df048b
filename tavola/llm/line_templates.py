"""Line dedup by log templates: drop lines whose template recurs across documents.

A line's path through the template tree is its token count and its leading tokens; tokens
with a digit count as variable fields. Below that path a template leaves one third of the
remaining tokens open, so lines that differ in one part only share a template. A line stays
in the document with the smallest doc_id that has its template and is dropped from all others.

Counting templates combines before the shuffle, so a line in a third of all documents is one
row per task. Lines under ``MIN_TOKENS`` tokens are too short to leave a part open: they recur
only with the same tokens, digits included. Blank lines separate paragraphs and always stay.

Defined results: a null text stays null and has no lines; a document may end up with an empty
text; repeated rows of one doc_id count as one document. Other columns are kept by
``without_recurring_lines`` and ignored otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import materialized, table

MIN_TOKENS = 8
LEADING = 2
PARTS = 3
VARIABLE = "<*>"


def _templates(tokens: Column, size: Column) -> list[Column]:
    """One template hash per part of the tokens that may vary."""
    rest = size - LEADING
    bounds = [(rest * part / PARTS).cast("int") + LEADING for part in range(PARTS + 1)]
    parts = [F.slice(tokens, bounds[k] + 1, bounds[k + 1] - bounds[k]) for k in range(PARTS)]
    return [F.xxhash64(size, F.slice(tokens, 1, LEADING), F.lit(free), *[p for k, p in enumerate(parts) if k != free])
            for free in range(PARTS)]


def line_templates(documents: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """(doc_id, line, templates) of every line that is not blank; ``line`` counts from 0.

    Lines under ``min_tokens`` tokens have one template, their exact tokens.
    """
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    fixed = F.when(F.col("content").rlike("[0-9]"), F.regexp_replace("content", r"[^ ]*[0-9][^ ]*", VARIABLE)).otherwise(F.col("content"))
    tokens = lines.where(F.col("content").rlike(r"\S")).select("doc_id", "line", "content", F.array_remove(F.split(fixed, " "), "").alias("tokens"))
    exact = F.array(F.xxhash64(F.array_remove(F.split("content", " "), "")))
    templates = F.when(F.col("size") < min_tokens, exact).otherwise(F.array(*_templates(F.col("tokens"), F.col("size"))))
    return tokens.withColumn("size", F.size("tokens")).select("doc_id", "line", templates.alias("templates"))


def recurring_lines(documents: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """(doc_id, lines): numbers of the lines that an earlier document has in the same template."""
    lines = materialized(line_templates(documents, min_tokens), "line_templates").select(
        "doc_id", "line", F.explode("templates").alias("template"))
    # Written first, so that Spark knows its size and splits the join of a line that most documents hold.
    recurring = materialized(lines.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                             .where("first < last").drop("last"), "recurring_templates")
    return (lines.join(recurring, "template").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))


def without_recurring_lines(documents: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """The documents, all columns kept, with recurring lines cut from ``text``."""
    text = F.col("document.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    whole = documents.select("doc_id", F.struct("*").alias("document")).join(recurring_lines(documents, min_tokens), "doc_id", "left")
    cut = F.col("document").withField("text", F.when(F.col("lines").isNull(), text).otherwise(kept))
    return whole.select(cut.alias("document")).select("document.*")


def line_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its lines, the recurring ones dropped, and the text that remains."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    dropped = recurring_lines(documents)
    split = F.split("text", "\n")
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("lines", i)), "\n")
    return documents.join(dropped, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("lines").isNotNull(), F.size("lines")), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept).alias("text"))
