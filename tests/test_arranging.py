"""Tests for repartitioning examples into a fixed layout without shuffling derived features."""

from gridseries.plans.datasets.tables import read_training_rows
from gridseries.plans.models.features import as_examples, feature_formulas
from gridseries.sources.output import TableWriter


def test_recomputed_features_match_originals_exactly(spark, small_dir):
    examples = as_examples(read_training_rows(small_dir, TableWriter(spark)))
    formulas = feature_formulas(examples.names)
    expected_rows = examples.arranged().rows.collect()
    assert len(formulas) == 63 and expected_rows
    assert examples.arranged(formulas).rows.collect() == expected_rows
