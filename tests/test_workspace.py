import os

import pytest

from layerkit.workspace import finished, work_root, written


def test_finished_leaves_only_its_result(spark):
    folder = f"{work_root(spark)}/layerkit".removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    before = set(os.listdir(folder))

    def build():
        first = written(spark.range(5), "first")
        return finished(spark, lambda: written(first.where("id > 1"), "second").where("id > 2"), "inner")

    result = finished(spark, build, "outer")
    assert sorted(r.id for r in result.collect()) == [3, 4]
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["outer"]


def test_finished_cleans_up_after_a_failure(spark):
    folder = f"{work_root(spark)}/layerkit".removeprefix("file:")
    before = set(os.listdir(folder))

    def build():
        written(spark.range(5), "first")
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        finished(spark, build, "outer")
    assert set(os.listdir(folder)) == before
