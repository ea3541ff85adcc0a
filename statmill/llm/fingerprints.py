"""Merkle trees of documents: equal roots mean equal texts, and differing branches locate edits.

A paragraph is the text between line feeds, and its sentences are the leaves; a very long one is cut
wherever the hash of three characters says so. A section ends after a blank paragraph, or after one
whose hash says so. All cuts therefore depend on content and not on position: inserting a paragraph
changes only the section that it lands in. It is all SQL, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.arrays import bind, indices_where, prefix_scan, array_sum
from statmill.llm.corpus import document_id, document_text

_LEAF_HASH_DIGITS = 32
_SENTENCE_BOUNDARY = "(?<=[.!?] )"
_LONGEST_SENTENCE, _MEAN_CUT_CHARS = 512, 64
# One paragraph in four ends its section.
_SECTION_BOUNDARY_DIGITS = ("0", "1", "2", "3")


def merkle_tree(text: Column) -> Column:
    """struct(root, sections, paragraphs) of the whole text. Null is empty: one empty paragraph.

    Sections are struct(hash, first, n_paragraphs) and paragraphs struct(hash, n_chars, sentences).
    A sentence is its hash and length, as `hash:n_chars`. Each level hashes with a prefix of its
    own, so no node can pass for another.
    """

    def leaf(sentence: Column) -> Column:
        digest = F.substring(_hash("sentence", sentence), 1, _LEAF_HASH_DIGITS)
        return F.concat_ws(":", digest, F.length(sentence))

    def paragraph_of(line: Column) -> Column:
        def node(leaves: Column) -> Column:
            digest = _hash("paragraph", F.array_join(leaves, ","))
            return F.struct(
                digest.alias("hash"),
                F.length(line).alias("n_chars"),
                leaves.alias("sentences"),
            )

        pieces = F.flatten(
            F.transform(F.split(line, _SENTENCE_BOUNDARY), _split_long_sentence)
        )
        return bind(F.transform(pieces, leaf), node)

    def ends_section(paragraph: Column) -> Column:
        is_chosen = F.substring(paragraph["hash"], 1, 1).isin(*_SECTION_BOUNDARY_DIGITS)
        return is_chosen | (paragraph["n_chars"] == 0)

    def grow(paragraphs: Column) -> Column:
        def section(first: Column, after: Column) -> Column:
            digest = _parent_hash(
                "section", F.slice(paragraphs, first + 1, after - first)
            )
            return F.struct(
                digest.alias("hash"),
                first.alias("first"),
                (after - first).alias("n_paragraphs"),
            )

        def sections(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda after, i: section(
                    F.coalesce(F.get(ends, i - 1), F.lit(0)), after
                ),
            )

        def tree(branches: Column) -> Column:
            root = _parent_hash("document", branches)
            return F.struct(
                root.alias("root"),
                branches.alias("sections"),
                paragraphs.alias("paragraphs"),
            )

        marked = F.transform(
            indices_where(paragraphs, ends_section), lambda place: place + 1
        )
        return bind(
            bind(F.array_union(marked, F.array(F.size(paragraphs))), sections), tree
        )

    return bind(
        F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph_of), grow
    )


def likeness(tree: Column, other: Column) -> Column:
    """From 0 to 1: the share of both texts' characters in distinct sentences that both have.

    Differing roots count as one more character on each side, so only equal texts reach 1.
    """

    def weight(leaves: Column) -> Column:
        return array_sum(
            F.transform(
                leaves, lambda leaf: F.substring_index(leaf, ":", -1).cast("bigint")
            )
        )

    def overlap(ours: Column, theirs: Column) -> Column:
        either = weight(F.array_distinct(ours)) + weight(F.array_distinct(theirs))
        return 2 * weight(F.array_intersect(ours, theirs)) / (either + 2)

    # As strings the leaves are intersected by hashing. As structs they would be compared in pairs.
    ours, theirs = (
        F.flatten(side["paragraphs"]["sentences"]) for side in (tree, other)
    )
    differing = bind(
        ours, lambda left: bind(theirs, lambda right: overlap(left, right))
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(differing)


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """The numbers, from 0, of the paragraphs that `tree` has in place of what `other` has.

    Sections that both have are never opened. Of the others, the paragraphs count that are in none
    of the sections which only `other` has.
    """

    def in_differing_sections(ours: Column, theirs: Column) -> Column:
        def numbers(place: Column) -> Column:
            section = ours["sections"][place]
            return F.sequence(
                section["first"], section["first"] + section["n_paragraphs"] - 1
            )

        return F.flatten(
            F.transform(
                _unmatched_indices(
                    ours["sections"]["hash"], theirs["sections"]["hash"]
                ),
                numbers,
            )
        )

    def hashes(side: Column, numbers: Column) -> Column:
        return F.transform(numbers, lambda number: side["paragraphs"][number]["hash"])

    def unmatched(numbers: Column) -> Column:
        places = _unmatched_indices(
            hashes(tree, numbers), hashes(other, in_differing_sections(other, tree))
        )
        return F.transform(places, lambda place: numbers[place])

    return bind(in_differing_sections(tree, other), unmatched)


def moved_paragraphs(tree: Column, other: Column) -> Column:
    """The numbers of the paragraphs that both have, but which in `tree` follow another of those.

    A paragraph that is repeated has its place where it first stands.
    """
    ours, theirs = (side["paragraphs"]["hash"] for side in (tree, other))

    def links(order: Column) -> Column:
        return F.transform(order, lambda x, i: F.concat_ws(">", F.get(order, i - 1), x))

    def places(moved: Column) -> Column:
        found = F.array_except(
            F.sequence(F.lit(0), F.size(ours) - 1), _unmatched_indices(ours, moved)
        )
        return F.when(F.size(moved) > 0, found).otherwise(F.array())

    new_links = F.array_except(
        bind(F.array_intersect(ours, theirs), links),
        bind(F.array_intersect(theirs, ours), links),
    )
    return bind(
        F.transform(new_links, lambda link: F.substring_index(link, ">", -1)), places
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """One row per input row: doc_id, `fingerprint` (the root, in hex) and the whole `tree`.

    Null texts are empty, repeated rows repeat, an empty table gives no rows, and other columns are
    ignored. A very long text is hashed whole, in time and memory linear in it.
    """
    trees = documents.select(
        document_id().alias("doc_id"), merkle_tree(document_text()).alias("tree")
    )
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def compare_trees(tree: Column, revised: Column) -> Column:
    """struct(fingerprint, other_fingerprint, likeness, changed, removed, moved) of two trees.

    `changed` numbers the paragraphs of `revised` that are new or edited, and `moved` those that
    stand elsewhere. `removed` numbers those of `tree` that are gone or edited.
    """
    return F.struct(
        tree["root"].alias("fingerprint"),
        revised["root"].alias("other_fingerprint"),
        likeness(tree, revised).alias("likeness"),
        changed_paragraphs(revised, tree).alias("changed"),
        changed_paragraphs(tree, revised).alias("removed"),
        moved_paragraphs(revised, tree).alias("moved"),
    )


def compare_texts(text: Column, other: Column) -> Column:
    """`compare_trees` for two texts, each hashed once."""
    trees = F.transform(F.array(text, other), merkle_tree)
    return bind(trees, lambda both: compare_trees(both[0], both[1]))


def _split_long_sentence(sentence: Column) -> Column:
    def cut(characters: Column) -> Column:
        def marked(character: Column, i: Column) -> Column:
            last_three = F.concat(
                F.get(characters, i - 2), F.get(characters, i - 1), character
            )
            is_end = F.crc32(last_three) % _MEAN_CUT_CHARS == 0
            return F.when(is_end, F.concat(character, F.lit("\n"))).otherwise(character)

        return F.split(
            F.array_join(F.transform(characters, marked), ""), "\n|(?<=[。！？])"
        )

    is_long = F.octet_length(sentence) > _LONGEST_SENTENCE
    return F.when(is_long, bind(F.split(sentence, ""), cut)).otherwise(
        F.array(sentence)
    )


def _hash(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _parent_hash(level: str, children: Column) -> Column:
    return _hash(level, F.array_join(children["hash"], ""))


def _unmatched_indices(hashes: Column, others: Column) -> Column:
    """The places of the hashes that are not among the others, found by sorting both together."""

    def entries(values: Column, is_ours: bool) -> Column:
        return F.transform(
            values,
            lambda x, i: F.struct(
                x.alias("hash"), (i if is_ours else F.lit(-1)).alias("place")
            ),
        )

    def unseen(merged: Column) -> Column:
        theirs = F.transform(
            merged, lambda entry: F.when(entry["place"] < 0, entry["hash"])
        )
        seen = prefix_scan(theirs, lambda earlier, later: F.coalesce(later, earlier))
        places = F.zip_with(
            merged,
            seen,
            lambda entry, last: F.when(~entry["hash"].eqNullSafe(last), entry["place"]),
        )
        return F.sort_array(F.filter(places, lambda place: place.isNotNull()))

    return bind(
        F.sort_array(F.concat(entries(others, False), entries(hashes, True))), unseen
    )
