import hashlib

from pricepaths.llm.findings import candidates, fit_findings, review_findings

SCHEMA = "text string, path string, secret int"


def invented(i):
    """Made-up credentials and look-alikes for the test."""
    code = hashlib.sha256(str(i).encode()).hexdigest()
    kind = i % 4
    text = [
        f'some plain words token = "{code[:40]}" and more',
        f"reset the password: {code[:12].upper()}{code[12:30]} today",
        f"merged in commit {code[:40]} by someone",
        "call the plain_words_and_more_someone_merged function here",
    ][kind]
    return text, ["src/app.py", "conf/site.yml", "log/changes.txt", "src/app.py"][kind], int(kind < 2)


def test_forest_tells_new_secrets_from_look_alikes(spark):
    model = fit_findings(spark.createDataFrame([invented(i) for i in range(400)], SCHEMA))
    fresh = [(i, *invented(i)) for i in range(1000, 1200)]
    docs = spark.createDataFrame(fresh, "doc_id long, text string, source string, truth int")
    found = {r.id: r.secret for r in review_findings(docs, model).collect()}
    assert len(found) == 200
    assert sum(found[i] == bool(y) for i, _, _, y in fresh) >= 195


def test_candidates_neighbours_and_odd_rows(spark):
    long = "A1" * 15
    rows = [(1, f'key = "{long}", next'), (2, None), (3, ""), (4, long), (5, f"{long} {long}"), (6, "é" * 40)]
    found = candidates(spark.createDataFrame(rows, "id long, text string")).collect()
    got = sorted((r.id, r.position, r.candidate, r.before_2, r.before_1, r.after_1) for r in found)
    assert got == [
        (1, 2, long, "key", "=", "next"),
        (4, 0, long, "", "", ""),
        (5, 0, long, "", "", "a" * 15),
        (5, 1, long, "", "a" * 15, ""),
    ]


def test_every_run_of_a_word_is_a_candidate(spark):
    # Made-up credentials for the test.
    one, two, three = "A1" * 12, "b2" * 12, "C3" * 12
    rows = [(1, f"see a:{one};b:{two}"), (2, f"{one}.{two}.{three}"), (3, f'{{"k":"{one}","l":"{one}"}} {two}')]
    found = candidates(spark.createDataFrame(rows, "id long, text string")).collect()
    assert sorted((r.id, r.position, r.run, r.candidate) for r in found) == [
        (1, 1, 0, one),
        (1, 1, 1, two),
        (2, 0, 0, one),
        (2, 0, 1, two),
        (2, 0, 2, three),
        (3, 0, 0, one),
        (3, 0, 1, one),
        (3, 1, 0, two),
    ]


def test_nothing_to_learn_from(spark, documents):
    one_kind = spark.createDataFrame([invented(0), (None, None, 1), ("x", "y", None)], SCHEMA)
    assert fit_findings(one_kind) is None
    assert fit_findings(one_kind.limit(0)) is None
    docs = documents([(1, "k " + "b2" * 12, None, None), (None, None)])
    assert [(r.id, r.score, r.secret) for r in review_findings(docs, None).collect()] == [(1, 1.0, True)]
