import pytest

from celltrail.settings import Settings, check_settings, overridden


def test_overrides_are_reverted_on_context_exit(spark):
    with overridden(spark, max_speed=50, forest_depths=[2, 4], label_header=True):
        with overridden(spark, max_speed=7):
            assert Settings.of(spark.range(1)).max_speed == 7.0
        assert Settings.of(spark) == Settings(
            max_speed=50.0, forest_depths=(2, 4), label_header=True
        )
    assert Settings.of(spark) == Settings()


@pytest.mark.parametrize(
    "texts",
    [
        {"max_sped": "1"},
        {"max_speed": "fast"},
        {"label_header": "yes"},
        {"min_clusters": "6"},
    ],
)
def test_rejects_unknown_settings_and_invalid_values(spark, texts):
    with overridden(spark, **texts), pytest.raises(ValueError):
        check_settings(spark)
