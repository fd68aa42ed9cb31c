"""Test the classifiers with their full hyperparameter grids on the largest sample."""

from celltrail.jobs import modelling
from celltrail.learning.families import FAMILIES
from tests.support import load_sample_data


def test_best_model_per_family_generalises_to_test_set(spark, output):
    data = load_sample_data("sf0.1")
    trained = modelling.train_on_apps(
        spark, data.path("app_logs"), data.path("label_lines"), output
    )
    report = trained.report.collect()
    best_by_family = {row.family: row for row in report if row.is_best}
    assert len(report) == 26 and best_by_family.keys() == set(FAMILIES)
    assert all(
        row.validation_auc <= best_by_family[row.family].validation_auc
        for row in report
    )
    assert all(row.test_auc >= 0.75 for row in best_by_family.values())
    assert tuple(trained.chosen) == max(report, key=lambda row: row.validation_auc)[:3]
