"""The secret scan against a plain reading of its rules, on made-up texts."""

from __future__ import annotations

import random
import re
import string

from fleetlens.llm import secret_scan

# made-up credentials: none was ever in use
RANDOM_KEY = "q7Zt4mXw9LbR2cVn8KdF5hJs"
DIGEST = "9E107D9D372BB6826BD81D3542A419D6"


def test_random_strings_stand_out_and_digests_and_names_do_not():
    encoding = secret_scan.load_encoding()
    rng = random.Random(5)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(500)]
    assert sum(bool(secret_scan.secret_spans(f"see {k} there", encoding)) for k in keys) >= 490
    for public in (DIGEST, "3F2504E0-4F89-11D3-9A0C-0305E82C3301", "release_2024-01/build7/notes", "internationalisation2", "1234567890123456789"):
        assert not secret_scan.secret_spans(f"see {public} there", encoding), public


def by_the_rules(text):
    """Known shapes read with their widest patterns, and short matches dropped afterwards."""
    shapes = ((r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
               r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24))
    return sorted((m.start(), kind, m.end()) for kind, (shape, group, least) in enumerate(shapes)
                  for m in re.finditer(shape, text) if len(m[group]) >= least)


def test_known_shapes_match_a_plain_reading():
    encoding, rng = secret_scan.load_encoding(), random.Random(6)
    parts = ["password", "Api_Key", "apikey", "TOKEN", "toKen", "ſecret", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "abcdef12" * 3, "deadbeef", "a.b", "-", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        known = [s for s in secret_scan.secret_spans(text, encoding) if s[1] < len(secret_scan.SHAPES)]
        assert known == by_the_rules(text), text


def test_odd_rows_of_a_table(spark, scratch_dir):
    text = f"é password = hunter2hunter2 and {RANDOM_KEY}"
    rows = [(1, text, "x"), (1, text, "x"), (2, None, None), (None, "", "x"), (3, "word " * 50000 + RANDOM_KEY, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")  # a column named like the result
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in secret_scan.find_secrets(docs).collect())
    both = [("assign", 2, 27), ("random", 32, 56)]
    assert got == [(0, []), (1, both), (1, both), (2, []), (3, [("random", 250000, 250024)])]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
    docs.select("doc_id", "text").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in secret_scan.run_secret_scan(spark, scratch_dir).collect()}
    assert found[1].spans == "assign:2:27,random:32:56" and (found[1].n_assign, found[1].n_hex, found[2].spans) == (1, 0, "")
