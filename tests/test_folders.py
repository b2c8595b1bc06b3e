from casemart.sources.csv_files import CsvFolder
from casemart.sources.folders import file_stream

PARTITION_DISCOVERY_PARALLELISM_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def test_file_stream_caps_partition_discovery_parallelism_unless_configured(
    spark, configure
):
    configure(PARTITION_DISCOVERY_PARALLELISM_KEY, "77")
    file_stream(spark)
    assert spark.conf.get(PARTITION_DISCOVERY_PARALLELISM_KEY) == "77"
    spark.conf.unset(PARTITION_DISCOVERY_PARALLELISM_KEY)
    file_stream(spark)
    assert (
        int(spark.conf.get(PARTITION_DISCOVERY_PARALLELISM_KEY))
        == 2 * spark.sparkContext.defaultParallelism
    )


def test_file_listing_partition_count_does_not_grow_with_file_count(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    cores = spark.sparkContext.defaultParallelism
    for i in range(5 * cores):
        (tmp_path / f"{i}.csv").write_text("header\n")
    files_df = CsvFolder(spark, str(tmp_path)).files
    assert (
        files_df.count() == 5 * cores and files_df.rdd.getNumPartitions() <= 2 * cores
    )
