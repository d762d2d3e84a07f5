import pytest


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    """Use enough shuffle partitions to split groups without the overhead of empty tasks."""
    set_conf("spark.sql.shuffle.partitions", "3")
