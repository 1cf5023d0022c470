"""The table of current users: newest line wins, and a merge reads new files only."""

import os

from rillet.plans import users


def _write(root, path, *lines):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w") as f:
        f.write("".join(f"{line}\n" for line in lines))


def _rows(spark, table):
    return {r.id: (r.name, r.age, r.dt, r.lines) for r in users.current_users(spark, table).collect()}


def test_newest_valid_line_of_each_user(spark, scratch):
    # Made-up users.
    root, table = f"{scratch}/in", f"{scratch}/table"
    _write(root, "dt=__DEFAULT_PARTITION__/a.csv", "1,old,9", "4,only,4")
    _write(root, "dt=2020-01-02/a.csv", "1,a,1", "1,b,", "", "2,c", ",nobody,3")
    _write(root, "dt=2020-01-02/b.csv", "2,x,5", "3,y,6")
    assert users.merge_user_files(spark, root, table) == 3
    first = {1: ("b", None, "2020-01-02", 3), 2: ("x", 5, "2020-01-02", 1), 3: ("y", 6, "2020-01-02", 1), 4: ("only", 4, None, 1)}
    assert _rows(spark, table) == first
    bad = spark.read.parquet(f"{table}/quarantine").collect()
    assert [(r.path.rpartition("/")[2], r.line_no, r.line, r.reason) for r in bad] == [("a.csv", 4, "2,c", "fields")]


def test_later_merges_read_new_files_only(spark, scratch):
    root, table = f"{scratch}/in", f"{scratch}/table"
    _write(root, "dt=2020-01-02/a.csv", "1,a,1", "2,b,2")
    assert users.merge_user_files(spark, root, table) == 1
    before = users.current_users(spark, table)
    # Were the first file read again, its changed line would show.
    _write(root, "dt=2020-01-02/a.csv", "1,z,1", "2,z,2")
    _write(root, "dt=2020-01-01/late.csv", "1,late,7")
    _write(root, "dt=2020-01-03/a.csv", "2,,3")
    assert users.merge_user_files(spark, root, table) == 2
    assert _rows(spark, table) == {1: ("a", 1, "2020-01-02", 2), 2: (None, 3, "2020-01-03", 2)}
    assert {r.id: r.lines for r in before.collect()} == {1: 1, 2: 1}  # an earlier version stays readable
    assert users.merge_user_files(spark, root, table) == 0


def test_merged_users_match_sql(spark, sf0001, scratch):
    from rillet.sinks.current import merge_newest
    from rillet.sources.csv_lines import checked_users
    from tests.compare import assert_same
    rows = checked_users(users.user_lines(spark, sf0001)).where("reason is null and id is not null")
    merge_newest(rows.select("id", "name", "age", "dt", "path", "line_no"), ["all"], f"{scratch}/t", "id", ["dt", "path", "line_no"])
    assert assert_same(users.current_users(spark, f"{scratch}/t"), users.CURRENT_USERS_SQL, sf0001) > 0
