import os

from rillet.sources.csv_lines import read_numbered_lines, users_from_lines
from rillet.sources.tables import read_table


def test_numbered_lines_round_trip(spark, odd, scratch):
    lines = read_table(spark, odd, "user_csv_lines").toPandas()
    for path, group in lines.groupby("path"):
        target = os.path.join(scratch, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        body = group.sort_values("line_no").line
        with open(target, "w", newline="") as fh:
            fh.write("".join(f"{line}\n" for line in body))
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "2k")
    try:
        got = read_numbered_lines(spark, f"{scratch}/users").toPandas()
    finally:
        spark.conf.set(key, old)
    got["path"] = got.path.str.split(scratch.rstrip("/") + "/", n=1).str[1]
    want = lines.assign(line=lines.line.str.replace("\r$", "", regex=True))
    cols = ["path", "line_no", "line"]
    assert (got.sort_values(cols[:2]).reset_index(drop=True)[cols]
            .equals(want.sort_values(cols[:2]).reset_index(drop=True)[cols].astype(got.dtypes)))


def test_users_from_small_lines(spark):
    # Made-up lines of a partitioned user file.
    rows = [("users/dt=2019-08-25/part-0.csv", 1, "1,a,1"),
            ("users/dt=2019-08-25/part-0.csv", 2, "2,a,2"),
            ("users/dt=__DEFAULT_PARTITION__/part-0.csv", 1, " 3 ,Li Wei,"),
            ("users/dt=__DEFAULT_PARTITION__/part-0.csv", 2, "4,b"),
            ("users/dt=__DEFAULT_PARTITION__/part-0.csv", 3, ""),
            ("users/dt=__DEFAULT_PARTITION__/part-0.csv", 4, "5,c,x")]
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    got = sorted((r.id, r.name, r.age, r.dt) for r in users_from_lines(df).collect())
    assert got == [(1, "a", 1, "2019-08-25"), (2, "a", 2, "2019-08-25"), (3, "Li Wei", None, None)]
