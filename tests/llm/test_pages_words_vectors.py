"""Main text of pages, spelling variants and vector codes, against direct computation on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from freightline.llm import main_text, page_blocks, spelling, vector_codes


def test_page_blocks():
    page = "<!-- no --><p>a<b>c</b> d<p>e &amp f&nbsp;g<ul><li>x<li>y<br>z</ul><script>if (a<b) '</p>'</script>tail<p title='a>b'>q"
    assert [(b.tag, b.text) for b in page_blocks.page_blocks(page)] == [("p", "ac d"), ("p", "e & f g"), ("li", "x"), ("li", "y z"), ("", "tail"), ("p", "q")]
    assert page_blocks.page_blocks("") == [] and len(page_blocks.page_blocks("<div a='" * 20_000)) == 1
    link = page_blocks.page_blocks("<div>12<a>3456</a></div>")[0]
    assert abs(link.linked - 4 / 6) < 1e-9


def test_labeller_on_pages_that_it_never_saw():
    weights, right = main_text.fit(), []
    for features, main in main_text._practice(77, 150):
        x = np.tanh(features @ weights["in"] + weights["in_bias"])[:, None]
        there = np.ones((len(x), 1, 1), np.float32)
        on, back = main_text._read(weights, "on", x, there)[0], main_text._read(weights, "back", x[::-1], there)[0][::-1]
        chance = np.concatenate([on, back, x], axis=2) @ weights["out"] + weights["out_bias"]
        right.extend((chance[:, 0, 0] >= 0) == (main > 0))
    assert np.mean(right) > 0.98


def test_slopes_equal_differences():
    draw = np.random.default_rng(2)
    weights = main_text._new_weights(draw)
    features = draw.standard_normal((5, 3, page_blocks.FEATURES)).astype(np.float32) / 20
    there, main = np.ones((5, 3, 1), np.float32), (draw.random((5, 3, 1)) < 0.5).astype(np.float32)
    there[3:, 1] = 0

    def loss():
        x = np.tanh(features @ weights["in"] + weights["in_bias"])
        on, back = main_text._read(weights, "on", x, there)[0], main_text._read(weights, "back", x[::-1], there[::-1])[0][::-1]
        chance = main_text._sigmoid(np.concatenate([on, back, x], axis=2) @ weights["out"] + weights["out_bias"]).astype(np.float64)
        return -(np.log(np.where(main > 0, chance, 1 - chance)) * there).sum() / there.sum()

    slopes = main_text._slopes(weights, features, there, main)
    for name in ("on_h", "back_x", "on_bias", "in_bias", "out"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        value = weights[name][place]
        weights[name][place] = value + 0.01
        above = loss()
        weights[name][place] = value - 0.01
        assert abs((above - loss()) / 0.02 - slopes[name][place]) < 0.02 * abs(slopes[name][place]) + 1e-4, name
        weights[name][place] = value


def test_main_texts(spark):
    prose = "It was a long way to the old harbour, and nobody had told them about the rain. "
    page = f"""<html><body><nav><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul></nav><div class="ad">Buy now, only today.</div>
        <article><h1>The harbour</h1><p>{prose * 3}<p>R&amp;D {prose}</article><footer>&copy; nobody</footer></body></html>"""
    rows = [(1, page, "x"), (1, page, "x"), (2, None, "y"), (None, "", None), (3, "<p", "z")]
    found = main_text.main_texts(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    text = " ".join(f"The harbour {prose * 3} R&D {prose}".split())
    assert Counter(map(tuple, found)) == Counter([(1, text), (1, text), (2, ""), (None, ""), *[tuple(r) for r in found if r.page_id == 3]])
    assert main_text.main_texts(spark.createDataFrame([], "page_id long, html string")).count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_equals_brute_force(spark):
    draw = random.Random(4)
    stems = ["".join(draw.choice("abcéß") for _ in range(draw.randint(1, 7))) for _ in range(60)]
    words = {}
    for _ in range(700):
        word = list(draw.choice(stems))
        for _ in range(draw.randint(0, 2)):
            word[draw.randrange(len(word))] = draw.choice(("", "a", "é", "xy"))
            word = word or ["q"]
        words["".join(word) or "q"] = draw.choice((5, 6, 30, 31, 200, 5000))
    expected, forms = {}, {}
    for word, n in words.items():
        near = [other for other in words if one_edit(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        expected[word] = [forms[word], None, n, len(near), words[best] if forms[word] else None]
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        expected[word][1] = root
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.usual_forms(table).collect()} == expected
    assert spelling.usual_forms(table.limit(0)).count() == 0


def test_word_counts(spark):
    rows = [(1, "Été, ÉTÉ été's Naïve“naïve”"), (2, None), (None, ""), (3, "x×y ÷ 12 łódź"), (3, "x×y")]
    found = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {"Été": 1, "ÉtÉ": 1, "été": 1, "s": 1, "naïve": 2, "x×y": 2, "÷": 1, "ód": 1}
    slipped = spelling.word_counts(spark.createDataFrame([(7, "abcdefg " * 3)], "doc_id long, text string"), slip_every=1).collect()
    assert len(slipped) == 1 and len(slipped[0].word) == 6 and slipped[0].n == 3


def lloyd(vectors, parts, entries, rounds):
    """The same codebooks, fitted in one piece."""
    steps = np.floor(np.array(vectors) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = steps[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((steps[:, :, None] - books) ** 2).sum(axis=-1)
        entry = distance.argmin(axis=-1)
        if last:
            return entry, distance.min(axis=-1).sum(axis=1), books
        for part in range(parts):
            for k in range(books.shape[1]):
                if (members := entry[:, part] == k).any():
                    books[part, k] = steps[members, part].sum(axis=0) // members.sum()


@pytest.mark.parametrize("count", [3, 300])
def test_vector_codes_equal_plain_lloyd(spark, count):
    draw = np.random.default_rng(count)
    vectors = (draw.standard_normal((count, 16)) + 3 * draw.integers(0, 2, (count, 1))).round(3)
    vectors[count // 2:] = vectors[count // 2]  # half of the rows are alike
    rows = [(k, v.tolist(), None if k % 3 else k % 2) for k, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [1.0] * 15 + [None], 1), (-3, [float("nan")] * 16, 1), (-4, [float("inf")] * 16, 1), (-5 + 10_000, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    codes, books = vector_codes.fit_codes(table, entries=7)
    entry, error, expected = lloyd(vectors, 8, 7, 6)
    assert (books == expected).all()
    assert {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()} == {
        k: ("".join(f"{e:02x}" for e in entry[k]), int(error[k]), rows[k][2]) for k in range(count)}


def test_vector_codes_without_vectors(spark, scratch):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    none.write.parquet(f"{scratch}/embeddings.parquet")
    assert vector_codes.compressed_embeddings(spark, scratch).count() == 0
