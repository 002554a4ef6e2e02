import pytest

from roadtide.llm.frames import SHUFFLE_CLEANUP, short_lived_shuffles


@pytest.mark.parametrize("before", ["true", "false"])
def test_restores_shuffle_cleanup_config_after_exception(spark, setting, before):
    setting(SHUFFLE_CLEANUP, before)
    with pytest.raises(KeyError), short_lived_shuffles(spark):
        with short_lived_shuffles(spark):
            assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
        raise KeyError
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
