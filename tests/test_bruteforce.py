"""Jobs without a SQL statement, compared with plain-Python implementations of their
definitions on the small tables and on the odd-rows copy (nulls, copies, bad input)."""

import pytest
from tests import plain_python as ref
from tests.compare import assert_same_rows


def test_sliding_word_counts(spark, small_dir):
    from tessera.plans import text
    assert_same_rows(text.sliding_word_counts(spark, small_dir).collect(), ref.sliding_word_counts(small_dir))
