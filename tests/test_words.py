import pytest

from rillet.functions.text import has_visible_char, split_fields, split_tokens
from rillet.plans import words
from tests.compare import assert_same


def test_split_rules(spark):
    rows = [("a b  ",), (" a  b",), ("",), ("  ",), (None,), ("x\ty z\r",)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(split_tokens("line")).collect()]
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], None, ["x\ty z\r"]]


def test_split_commas(spark):
    df = spark.createDataFrame([("a",), ("a,",), ("a,1,x",), ("",), (",,",), ("a,,b",)], "v string")
    got = [r[0] for r in df.select(split_fields("v", ",")).collect()]
    assert got == [["a"], ["a"], ["a", "1", "x"], [""], [], ["a", "", "b"]]


def test_blank_rule(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), ("\r",), (" ",), ("　",),
                                (" x ",), (None,)], "line string")
    got = [r[0] for r in df.select(has_visible_char("line")).collect()]
    assert got == [False, False, False, False, True, True, True, None]


def test_word_count_fixture(spark):
    df = spark.createDataFrame([("a b",), ("a c",), ("a d",), ("e b d",)], "line string")
    got = {r["word"]: r["count"] for r in words.word_counts(df).collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "d": 2, "e": 1}


@pytest.mark.parametrize("name,sql", [
    ("batch_word_count", words.WORD_COUNT_SQL),
    ("tokenize_lines", words.TOKENS_SQL),
    ("filter_blank_lines", words.NON_BLANK_LINES_SQL),
    ("quarantine_poison_lines", words.POISON_LINES_SQL),
    ("word_running_count", words.RUNNING_COUNT_SQL),
    ("word_rolling_reduce_no_stop_word", words.ROLLING_REDUCE_SQL),
    ("word_count_window_tumbling", words.WORD_COUNT_WINDOW_TUMBLING_SQL),
    ("word_count_window_sliding", words.WORD_COUNT_WINDOW_SLIDING_SQL),
    ("word_arrival_sliding", words.WORD_ARRIVAL_SLIDING_SQL),
    ("word_arrival_session", words.WORD_ARRIVAL_SESSION_SQL),
])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_word_jobs_match_sql(spark, data_root, name, sql, dataset):
    tables = f"{data_root}/{dataset}"
    n = assert_same(getattr(words, name)(spark, tables), sql, tables)
    assert n > 0


def test_approx_distinct_words(spark, sf001):
    from tests.compare import duck
    got = words.approx_distinct_words_per_window(spark, sf001).toPandas()
    exact = duck(words._TOK_TS + """
        SELECT make_timestamptz(us // 3600000000 * 3600000000) AS window_start,
               count(DISTINCT word) AS n FROM tok GROUP BY 1""", sf001)
    assert len(got) == len(exact)
    m = got.assign(window_start=got.window_start.astype("datetime64[us]")).merge(
        exact.assign(window_start=exact.window_start.dt.tz_localize(None).astype("datetime64[us]")),
        on="window_start")
    assert len(m) == len(exact)
    assert ((m.distinct_words - m.n).abs() <= 0.05 * m.n).all()


def test_poison_fail_mode(spark):
    # Made-up lines for the test; the second one holds the poison token.
    df = spark.createDataFrame([(1, "a b"), (2, "x word y")], "line_id long, line string")
    with pytest.raises(Exception, match="line_id 2"):
        words.fail_on_poison(df).collect()
    assert words.clean_lines(df).count() == 1


def test_unicode_spaces_and_forms_stay_inside_tokens(spark):
    # Made-up lines: no-break and ideographic spaces, composed and decomposed accents, CJK.
    lines = ["café café", "a b a　b", "你好 你好", "Hello hello hello,"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["word"]: r["count"] for r in words.word_counts(df).collect()}
    assert got == {"café": 1, "café": 1, "a b": 1, "a　b": 1,
                   "你好": 2, "Hello": 1, "hello": 1, "hello,": 1}
