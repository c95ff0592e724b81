from martwright.session import FREE_SHUFFLES, freeing_shuffles


def test_overlapping_blocks_restore_the_setting(spark):
    before = spark.conf.get(FREE_SHUFFLES, None)
    first, second = freeing_shuffles(spark), freeing_shuffles(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(FREE_SHUFFLES) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(FREE_SHUFFLES, None) == before
