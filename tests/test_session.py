"""Session helpers: concurrent writes."""

import pytest

from stratum.plans.warehouse_build import in_parallel


def test_parallel_tasks_keep_their_names_and_raise_failures(spark):
    out = in_parallel({"a": lambda: spark.range(3), "b": lambda: spark.range(5)})
    assert {k: v.count() for k, v in out.items()} == {"a": 3, "b": 5}
    with pytest.raises(ValueError):
        in_parallel({"ok": lambda: spark.range(1), "bad": lambda: (_ for _ in ()).throw(ValueError("x"))})
