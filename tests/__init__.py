"""Test suite of tavola."""
