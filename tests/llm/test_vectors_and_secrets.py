"""Near-duplicate vectors against brute force, and the secret scan on invented findings."""

import base64
import uuid

import numpy as np

from recall_lake.llm import secret_scan, vector_dedup


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(60):
        centre = rng.normal(size=16)
        rows += [(len(rows) + j, (centre + rng.normal(size=16) * 0.12).tolist(), k % 2, "x") for j in range(5)]
    usable = len(rows)
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, rows[0][1][:8]]
    rows += [(usable + k, vector, 0, "x") for k, vector in enumerate(odd)] + [(usable + 9, rows[0][1], None, "x"), rows[1]]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, size string"))
    points = np.array([row[1] for row in rows[:usable]])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[:usable]])
    linked = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(usable)
    for _ in range(usable):
        component = np.where(linked, component, usable).min(axis=1)
    got = {row.vec_id: row for row in found.collect()}
    assert len(got) == usable + 6
    for k in range(usable):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (linked[k].sum() - 1, component[k], component[k] == k)
    assert all(got[k].n_links == 0 and got[k].kept for k in got if k >= usable)


def test_vectors_are_compared_exactly_when_the_search_keeps_missing_links(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 8))
    points = np.repeat(centres, 3, axis=0) + rng.normal(size=(60, 8)) * 0.1
    steps, find = [], vector_dedup.find_links
    monkeypatch.setattr(vector_dedup, "audit_recall", lambda *_: 0.0)
    monkeypatch.setattr(vector_dedup, "find_links", lambda *each: steps.append(each[4:]) or find(*each))
    rows = [(k, point.tolist(), 0) for k, point in enumerate(points)]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    links = (points @ points.T >= 0.98).sum(axis=1) - 1
    assert {row.vec_id: row.n_links for row in found.collect()} == dict(enumerate(links))
    assert steps[-1] == (True,) and not any(sum(each) for each in steps[:-1])


def test_a_large_group_does_not_hide_missed_links_of_small_ones(spark):
    rng = np.random.default_rng(6)
    points = np.vstack([np.repeat(rng.normal(size=(1, 16)), 100, axis=0), np.repeat(rng.normal(size=(40, 16)), 2, axis=0)])
    vectors = spark.createDataFrame([(k, 0, 16, p.tolist()) for k, p in enumerate(points)], "vec_id long, label int, size int, vector array<double>")
    links = spark.createDataFrame([(k, 99 if k < 100 else 0, k) for k in range(180)], "vec_id long, n_links long, joined long")
    assert abs(vector_dedup.audit_recall(vectors, links, 0.98) - 100 / 180) < 1e-9


def test_secrets_are_found_and_redacted_and_other_numbers_stay(spark):
    # All keys and numbers here are made up for the test.
    rng = np.random.default_rng(3)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))
    rows = [(k, f'the text says token = "{key()}" and goes on', 1) for k in range(30)]
    rows += [(30 + k, f"the card {rng.integers(10**15, 10**16)} was paid", 1) for k in range(30)]
    rows += [(90, None, 1), (91, "", 1), (92, "nothing to see", 1), (None, f"password={key()} again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = secret_scan.scan(docs)
    assert {row.doc_id for row in found.where("is_secret").collect()} == {*range(30), None}
    clean = {row.doc_id: row.text for row in secret_scan.redact(docs, found).collect()}
    assert clean[0] == f'the text says token = "{secret_scan.REDACTED}" and goes on' and clean[None] == "password=[SECRET] again"
    assert all(clean[k] == text for k, text, _ in rows[30:-1])
    assert secret_scan.scan(docs.where("doc_id = 92")).count() == 0


def test_keys_with_many_marks_are_secrets_and_paths_are_not(spark):
    # All keys and paths here are made up for the test.
    rng = np.random.default_rng(5)
    hyphened = lambda: "-".join("".join(rng.choice(list("abcdefghjkmnpqrstuvwxyz23456789"), 6)) for _ in range(5))
    makers = [
        lambda: str(uuid.UUID(bytes=rng.bytes(16))),
        hyphened,
        lambda: base64.urlsafe_b64encode(rng.bytes(64)).decode().rstrip("="),
    ]
    keys = [make() for make in makers for _ in range(40)]
    texts = [f"the secret token {key} opens the door" for key in keys]
    texts += [f"the report lies under /data/reports/year/summary-{k}/final_version here" for k in range(100, 160)]
    texts += ["data reports year summary final version"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan(docs)
    assert {row.doc_id for row in found.where("is_secret").collect()} == set(range(len(keys)))


def test_values_of_credential_words_are_secrets_whatever_their_form(spark):
    # All passwords and keys here are made up for the test.
    rng = np.random.default_rng(7)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))
    hidden = {
        "your password: Summer2024x.": "your password: [SECRET].",
        'set secret = "qWxRtzKp" now': 'set secret = "[SECRET]" now',
        "db_pwd=ab!c@d9 a password": "db_pwd=[SECRET] a password",
        '{"password":"x y","token":"t0k!n"}': '{"password":"[SECRET]","token":"[SECRET]"}',
        "see /etc/db_password=Winter!2023@home/1 there": "see /etc/db_password=[SECRET] there",
        "password: a and a banana": "password: [SECRET] and a banana",
    }
    plain = ["Author: Smith wrote it", "max_tokens = 512 at most", "the password was changed", "password: required"]
    texts = [*hidden, *plain, *(f'the text says token = "{key()}" and goes on' for _ in range(60))]
    texts += [f"the card {rng.integers(10**15, 10**16)} was paid" for _ in range(60)] + ["a new password is required"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan(docs)
    clean = {row.doc_id: row.text for row in secret_scan.redact(docs, found).collect()}
    assert [clean[k] for k in range(len(hidden) + len(plain))] == [*hidden.values(), *plain]
    assert {row.word for row in found.where("doc_id = 1").collect()} == {3}


def test_language_statistics_cover_all_documents(spark):
    rare = [f"{a}{b}zebra" for a in "abcdef" for b in "ghijkl"]
    texts = ["the usual words"] * 4000 + rare
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    surprise, common = secret_scan.language_statistics(docs)
    assert {row.word for row in common.collect()} == {"the", "usual", "words", *rare}
    assert len(surprise) == 27 * 27


def test_ordinary_words_after_credential_words_stay_in_every_language(spark):
    # All texts, passwords and keys here are made up for the test.
    rng = np.random.default_rng(11)
    letters = list("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789!%+")
    key = lambda size: "".join(rng.choice(letters, size - 2)) + "x7"
    clean = [
        "Forgot your password: click here",
        "Token: Müller kam gestern",
        "The secret: Schlüsselblume",
        "Authentication: Kerberos is used",
        "password: Kerberos decides",
        "Auth: OAuth2 for all",
        "password: OAuth2 replaces it",
        "password: 密码由系统自动生成，请稍后查看。",
        "Пароль и password: забудьте о нём",
        "Le mot de passe (password): n'oubliez pas",
        "Secret: étonnamment simple",
        "see http://example.org:8080/path and mail me@example.org",
    ]
    secrets = [("postgres://admin:", key(9), "@db.host/main")]
    secrets += [("Das Passwort, password: ", key(12), " gilt ab heute"), ("le token=", key(24), " est ici")]
    secrets += [("密码 password=", key(10), " 请勿外传"), ("ключ api_key: ", key(32), " здесь"), ("pwd: ", key(8), "")] * 4
    texts = clean + ["".join(parts) for parts in secrets]
    prose = ["the river runs past the old mill", "der Fluss läuft an der Mühle vorbei", "la rivière passe près du moulin", "река течёт мимо мельницы"]
    docs = spark.createDataFrame(list(enumerate(texts + prose * 50)), "doc_id long, text string")
    found = secret_scan.scan(docs)
    redacted = {row.doc_id: row.text for row in secret_scan.redact(docs, found).collect()}
    assert [redacted[k] for k in range(len(clean))] == clean
    # Recall is 1 on these, and precision too, as nothing else is called a secret.
    assert [redacted[len(clean) + k] for k in range(len(secrets))] == [f"{a}[SECRET]{b}" for a, _, b in secrets]
    assert found.where("is_secret").count() == len(secrets)
