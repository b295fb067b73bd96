import pytest


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    """Use fewer shuffle partitions: corpus jobs have many stages, and three partitions exercise every shuffle."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
