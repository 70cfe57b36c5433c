"""Near duplicates and repeated passages against brute force."""

import random

import xxhash

from lavka.llm import line_dedup, simhash
from lavka.llm.components import connected_components


def groups_by_search(nodes, linked):
    """The smallest node reachable from each node."""
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        queue = [start]
        while queue:
            node = queue.pop()
            if node not in found:
                found[node] = start
                queue += [x for x in nodes if x not in found and linked(node, x)]
    return found


def test_components_of_paths_stars_and_loops(spark):
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (2, 3)]
    edges += [(draw.randrange(200, 260), draw.randrange(200, 260)) for _ in range(40)]
    draw.shuffle(edges)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    pairs = {frozenset(e) for e in edges}
    nodes = {x for e in edges if e[0] != e[1] for x in e}
    assert got == groups_by_search(nodes, lambda a, b: frozenset((a, b)) in pairs)


def test_links_at_every_distance(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for base in list(prints):
        for _ in range(6):
            for _ in range(draw.randint(1, 5)):
                base ^= 1 << draw.randrange(64)
            prints.add(base)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    for distance in (0, 1, 2, 3):
        found = {r["node"]: r["component"] for r in simhash._groups(spark.createDataFrame([(x,) for x in signed], "bits long"), distance).collect()}
        want = groups_by_search(signed, lambda a, b, d=distance: ((a ^ b) & (1 << 64) - 1).bit_count() <= d)
        assert {frozenset(x for x in signed if found.get(x, x) == c) for c in map(lambda x: found.get(x, x), signed)} == {
            frozenset(x for x in signed if want[x] == c) for c in want.values()}


def plain_fingerprint(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    draw = random.Random(9)
    for n in (0, 1, 2, 3, 4, 300, 20_000):
        text = " ".join(draw.choices(["Ab", "c", "É", "dd", "\n"], k=n))
        assert simhash.fingerprint(text.encode(), 3) & (1 << 64) - 1 == plain_fingerprint(text)


def test_odd_documents_get_a_group(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["component_id"] for r in rows if r["fingerprint"] == "0" * 16} == {0}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_repeated_passages_stay_once(spark):
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(words[:60])
    lines = [" ".join(words[i:i + 6]) for i in range(100, 300, 6)]
    own = {i: f"opening {i}\n{passage}\nmiddle {i}\n" + "\n".join(lines) + f"\nend {i}" for i in range(5)}
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(list(own.items()), "doc_id long, text string")).collect()}
    assert rows[0]["text"] == own[0] and rows[0]["removed_lines"] == 0
    for i in range(1, 5):
        left = rows[i]["text"].split("\n")
        assert passage not in left
        assert f"opening {i}" in left and f"middle {i}" in left and f"end {i}" in left
        assert len([x for x in left if x in lines]) < len(lines) / 3  # only the rim of the passage is cut differently


def test_passages_inside_paragraphs_and_across_short_lines(spark):
    def prose(name, n):  # invented clauses of five words
        return [" ".join(f"{name}{i}w{k}" for k in range(5)) + ("." if i % 3 == 2 else ",") for i in range(n)]

    shared = prose("shared", 24)
    own = {i: (" " if i % 2 else "\n").join([*prose(f"a{i}", 9), *shared, *prose(f"b{i}", 9)]) for i in range(4)}
    own |= {i + 10: " ".join(prose(f"c{i}", 12) + shared[:3] + prose(f"d{i}", 12)) for i in range(3)}  # too short for a passage
    rows = line_dedup.remove_repeated_chunks(spark.createDataFrame(list(own.items()), "doc_id long, text string")).collect()
    left = {r["doc_id"]: r["text"] for r in rows}
    assert all(left[i] == own[i] for i in (0, 10, 11, 12))
    for i in (1, 2, 3):
        assert sum(x in left[i] for x in shared) <= 1
        assert all(x in left[i] for x in prose(f"a{i}", 9) + prose(f"b{i}", 9))


def test_passages_of_one_word_clauses_and_lines(spark):
    tags, menu = ", ".join(f"tag{i}" for i in range(60)) + ",", "\n".join(f"Entry{i}" for i in range(40))
    phrase = ", ".join(f"few{i}" for i in range(20)) + ","  # too short for a passage
    own = {i: f"start {i} of it.\n{tags} own words {i}.\n{phrase}\nmiddle {i}.\n{menu}\nend {i}." for i in range(4)}
    own |= {i: tags for i in (7, 8)}
    rows = line_dedup.remove_repeated_chunks(spark.createDataFrame(list(own.items()), "doc_id long, text string")).collect()
    left = {r["doc_id"]: r["text"] for r in rows}
    assert left[0] == own[0] and left[7] == left[8] == ""
    assert all(left[i] == f"start {i} of it. own words {i}.\n{phrase}\nmiddle {i}.\nend {i}." for i in (1, 2, 3))


def test_passages_without_spaces_between_words(spark):
    draw = random.Random(4)

    def clauses(n, first, mark):  # random characters, not real sentences
        return "".join("".join(chr(first + draw.randrange(40)) for _ in range(7)) + mark for _ in range(n))

    for first, mark in ((0x4E00, "，"), (0x3042, "。"), (0x0E01, " ")):
        shared = clauses(10, first, mark)
        ends = [(clauses(3, first, mark), clauses(3, first, mark)) for _ in range(3)]
        docs = spark.createDataFrame([(i, a + shared + b) for i, (a, b) in enumerate(ends)], "doc_id long, text string")
        left = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_chunks(docs).collect()}
        assert left == {i: a + (b if i else shared + b) for i, (a, b) in enumerate(ends)}


def test_short_single_lines_may_repeat(spark):
    docs = spark.createDataFrame([(i, f"All rights reserved\n{' '.join(f'{i}x{j}' for j in range(30))}") for i in range(4)], "doc_id long, text string")
    assert all(r["removed_lines"] == 0 for r in line_dedup.remove_repeated_chunks(docs).collect())


def test_odd_documents_keep_their_rows_and_columns(odd_docs, no_docs):
    found = line_dedup.remove_repeated_chunks(odd_docs)
    assert sorted(found.columns) == sorted(odd_docs.columns)
    assert sorted((r["text"] or "") for r in found.collect()) == sorted((r["text"] or "") for r in odd_docs.collect())
    assert line_dedup.remove_repeated_chunks(no_docs).count() == 0
