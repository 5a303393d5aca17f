"""Text statistics against direct counts, and verdicts on made-up texts."""

import random
import re

from crowdledger.llm.quality_rules import judge_quality

SCHEMA = "doc_id long, text string, lang string, source string, peers int, m0 string, scale double, x0 int, _lang string"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w), len(lines) - len(set(lines)), len(repeated)


def table(spark, texts):
    # The last five columns have names that the rules use themselves.
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else "en", "ab"[i % 2], 7, "m", 2.5, 3, "xx") for i, t in enumerate(texts)], SCHEMA)


def test_statistics_match_direct_counts_and_outliers_go(spark, words):
    rng = random.Random(4)
    ordinary = [" ".join(words(rng.randint(30, 90), seed)) for seed in range(300)]
    odd = [None, "", " \n\t", "one two", "a b c d e " * 6, "x\nx\n\nx \n" + ordinary[0], "é" * 30 + "\x0b" + ordinary[1]]
    # Invented junk: ordinary length, but mostly signs.
    junk = [" ".join("".join(rng.choices("#*$%&|<>", k=5)) for _ in range(60)) for _ in range(5)]
    texts = odd + ordinary + junk
    rows = {r.doc_id: r for r in judge_quality(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, *rest = counted(text)
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (n_words, *rest)
        assert rows[i].base_failed == (n_words < 10 or 100 * rest[-1] > 20 * n_words)
        assert (rows[i].peers, rows[i].m0, rows[i].scale, rows[i].x0, rows[i]["_lang"]) == (7, "m", 2.5, 3, "xx")
    kept = {i for i, r in rows.items() if r.kept}
    assert len(kept & set(range(len(odd), len(odd) + 300))) >= 297 and not kept & set(range(len(odd) + 300, len(texts)))
    assert judge_quality(table(spark, ["x"]).limit(0)).count() == 0
