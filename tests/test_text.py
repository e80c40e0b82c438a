from tidepool.operators.words import heavy_hitters, line_tokens, top_words, word_counts, word_counts_all_rules

# Two made-up lines that separate the narrow and the wide punctuation rules.
LINES = ["  It's a well-known fact: it is!", "", 'Is it? (It) "is" -- A+B & 1.10']


def lines(spark):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(LINES)], "file_name string, line_no int, value string")


def test_narrow_rule_counts(spark):
    got = {r.word: r.n for r in word_counts(lines(spark), "narrow").collect()}
    assert got == {"is": 2, '"is"': 1, "(it)": 1, "110": 1, "a": 1, "ab": 1, "fact": 1, "it": 1,
                   "it's": 1, "it?": 1, "wellknown": 1}


def test_wide_rule_counts(spark):
    got = {r.word: r.n for r in word_counts(lines(spark), "wide").collect()}
    assert got == {"is": 3, "it": 3, "--": 1, "110": 1, "a": 1, "ab": 1, "fact:": 1, "its": 1, "well-known": 1}


def test_both_rules_in_one_pass_and_top(spark):
    both = {(r.rule, r.word): r.n for r in word_counts_all_rules(lines(spark)).collect()}
    assert both[("narrow", "is")] == 2 and both[("wide", "is")] == 3
    top = [(r.word, r.n) for r in top_words(lines(spark), 2, "wide").collect()]
    assert top == [("is", 3), ("it", 3)]
    assert [r.word for r in heavy_hitters(lines(spark), 0.15, "wide").collect()] != []


def test_tokens_keep_positions_and_unicode_spaces(spark):
    df = spark.createDataFrame([("f", 1, "\ta b  c\x0b")], "file_name string, line_no int, value string")
    got = [(r.pos, r.token) for r in line_tokens(df).orderBy("pos").collect()]
    assert got == [(1, "a b"), (2, "c")]
    upper = spark.createDataFrame([("f", 1, "İstanbul ÆRØ")], "file_name string, line_no int, value string")
    assert {r.word for r in word_counts(upper, "narrow").collect()} == {"i̇stanbul", "ærø"}


def test_heavy_hitters_hold_their_bounds_among_many_rare_words(spark):
    # Word i of the frequent ones comes 40 * i times; the rare ones, most of the text, three times each.
    often = spark.range(1, 41).selectExpr("repeat(concat('often', id, ' '), int(40 * id)) value")
    rare = spark.range(60000).selectExpr("repeat(concat('rare', id, ' '), 3) value")
    text = often.union(rare).repartition(7)
    exact, total = {f"often{i}": 40 * i for i in range(1, 41)}, 40 * 820 + 180000
    found = {r.word: r.n_est for r in heavy_hitters(text, 0.004).collect()}
    assert {word for word, n in exact.items() if n >= 0.004 * total} <= found.keys()
    assert all(exact[word] >= 0.003 * total and 0 <= n - exact[word] <= 0.001 * total for word, n in found.items())
