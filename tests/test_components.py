import os
import random
import uuid

from starloom.operators.components import connected_components
from starloom.session import checkpoint_root
from starloom.streaming.feeds import landed_stream


def test_long_chain_star_and_loops(spark):
    names = list(range(500))
    random.Random(3).shuffle(names)
    chain = list(zip(names, names[1:]))
    star = [(1000, 1000 + i) for i in range(1, 300)]
    edges = [*chain, *star, (2001, 2000), (2000, 2001), (3000, 3000), (None, 5)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    want = {n: 0 for n in names} | {n: 1000 for n in range(1000, 1300)} | {2000: 2000, 2001: 2000}
    assert found == want
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_stream_loads_files_that_arrive_a_month_late(spark):
    root = f"{checkpoint_root(spark)}/test-late-{uuid.uuid4().hex[:8]}".replace("file:", "")
    for day, name in ((60, "new"), (0, "late")):
        spark.createDataFrame([(name,)], "v string").coalesce(1).write.parquet(f"{root}/tmp-{name}")
        part = next(f for f in os.listdir(f"{root}/tmp-{name}") if f.startswith("part-"))
        os.makedirs(f"{root}/in", exist_ok=True)
        os.link(f"{root}/tmp-{name}/{part}", f"{root}/in/{name}.parquet")
        os.utime(f"{root}/in/{name}.parquet", (1_700_000_000 + day * 86400,) * 2)
        stream = landed_stream(spark, f"{root}/in", spark.read.parquet(f"{root}/in").schema)
        stream.writeStream.option("checkpointLocation", f"{root}/state").trigger(availableNow=True).format("parquet").start(f"{root}/out").awaitTermination()
    assert {r.v for r in spark.read.parquet(f"{root}/out").collect()} == {"new", "late"}
