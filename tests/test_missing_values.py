"""Model jobs over tables with missing values."""

import math

import pytest

from tessera.plans import features, models
from tests import plain_python as ref


def usable(data_dir):
    return {r["vec_id"] for r in ref.rows(data_dir, "embeddings")
            if r["embedding"] and len(r["embedding"]) == 64 and all(x is not None and math.isfinite(x) for x in r["embedding"])}


@pytest.mark.parametrize("job", [models.kmeans, models.bisecting_kmeans, features.normalize_rows, features.standard_scale,
                                 features.min_max_scale, features.elementwise_product, features.slice_vector, features.dct,
                                 features.pca], ids=lambda j: j.__name__)
def test_unusable_embeddings_are_left_out(spark, odd_dir, job):
    got = [r["vec_id"] for r in job(spark, odd_dir).collect()]
    assert set(got) == usable(odd_dir) and len(got) == len([r for r in ref.rows(odd_dir, "embeddings") if r["vec_id"] in usable(odd_dir)])


def test_chi_square_without_missing_embeddings(spark, odd_dir):
    assert features.chi_square_select(spark, odd_dir).count() > 0


def test_every_line_item_is_predicted(spark, odd_dir):
    orders = {r["o_orderkey"]: r["o_orderdate"] for r in ref.rows(odd_dir, "orders")}
    rows = models.survival_regression(spark, odd_dir).collect()
    items = ref.rows(odd_dir, "lineitem")
    assert len(rows) == len(items)
    assert sum(r.prediction is None for r in rows) == sum(r["l_quantity"] is None or r["l_discount"] is None for r in items)
    assert sum(r.label is None for r in rows) == sum(orders.get(r["l_orderkey"]) is None or r["l_shipdate"] is None for r in items)
    assert all(r.q30 <= r.q60 and r.q30 > 0 for r in rows if r.prediction is not None)


def test_other_models_skip_rows_without_values(spark, odd_dir):
    fit = models.isotonic_regression(spark, odd_dir).collect()
    known = {r["l_quantity"] for r in ref.rows(odd_dir, "lineitem") if r["l_quantity"] is not None and r["l_extendedprice"] is not None}
    assert {r.quantity for r in fit} == known
    labelled = {r["doc_id"] for r in ref.rows(odd_dir, "labels") if r["quality"] is not None and r["doc_id"] % 5 == 0}
    assert {r.doc_id for r in models.text_classifier(spark, odd_dir).collect()} <= labelled
