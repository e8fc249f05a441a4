"""Document fingerprints from which the paragraphs that differ between two versions can be recovered.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the digests of a text's distinct
paragraphs. Each digest is added to one cell in each of three bands. Subtracting two tables cancels all common
paragraphs, and the others are peeled off cells that hold just one. If too many differ for that, larger tables are
tried. A table is held as its non-empty cells, and all of this runs in built-in functions, within the row.

A paragraph is a line that has a word, without the white space around it. A long line is several: each ends with the
first sentence that makes it ``PARAGRAPH_CHARS`` long. Otherwise one edit would leave a text without line breaks nothing
in common with its earlier version. A null text is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from touchline.functions.frames import quoted
from touchline.llm.expressions import bind, sanitize_text, positions, make_struct

# The cells in each band of a fingerprint. Three bands of 16 recover some 30 differing paragraphs.
DEFAULT_WIDTH = 16

PARAGRAPH_CHARS = 200

_BANDS = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 1 << 48

# Peeling takes off all lone digests at once. A table that is not empty after so many steps is too full.
_PEELING_STEPS = 24

_SENTENCE_END = r"(?:[.!?](?=\s)|[。！？])"
_PARAGRAPH = rf"\S(?:[^\n]{{{PARAGRAPH_CHARS - 2},}}?{_SENTENCE_END}|[^\n]*\S)?"


def with_fingerprints(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each ``text``, in place of any column of that name.

    Every row is treated alone, so null ids and repeated rows stay as they are.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text"), width))


def compare_versions(
    docs: DataFrame, versions: Sequence[str], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare each ``text`` with its other versions, which stand in the named columns of the same row.

    Adds the text's ``fingerprint`` and, for each name, ``<name>_fingerprint`` and ``<name>_difference``, the struct of
    :func:`compare_texts`; columns with these names are replaced. Each text is read and hashed once. Every row is
    treated alone, so null ids and repeated rows stay as they are.
    """
    sketches = array(
        *(_build_sketch(col(quoted(name)), width) for name in ("text", *versions))
    )
    own, *others = (col("sketches")[at] for at in range(1 + len(versions)))
    added = {"fingerprint": _written(own["table"], width)}
    for name, other in zip(versions, others):
        added[f"{name}_fingerprint"] = _written(other["table"], width)
        added[f"{name}_difference"] = _reconcile(own, other, width)
    row = struct(*(col(quoted(name)) for name in docs.drop(*added).columns))
    sketched = docs.select(row.alias("row"), sketches.alias("sketches"))
    return sketched.withColumns(added).select("row.*", *map(quoted, added))


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """The table of a text as a string of bounded length: its width, then ``cell:count:digests:checks`` per cell."""
    return _written(_build_table(paragraph_digests(text), _long_literal(width)), width)


def paragraph_digests(text: Column) -> Column:
    """The ``xxhash64`` of every distinct paragraph."""
    return array_distinct(
        transform(_split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def select_paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """The distinct paragraphs of a text that have one of the ``digests``, in their order; null if ``digests`` is.

    Given the ``added`` digests of a comparison, this is what a version newly says, though the old text is not at hand.
    """

    def those_after_their_digest(merged: Column) -> Column:
        found = F.filter(
            merged,
            lambda each, at: (each["at"] >= 0)
            & (get(merged, at - 1)["hash"] == each["hash"]),
        )
        return sort_array(transform(found, lambda each: each.dropFields("hash")))[
            "text"
        ]

    distinct = array_distinct(_split_paragraphs(text))
    own = transform(
        distinct,
        lambda paragraph, at: make_struct(
            hash=xxhash64(paragraph), at=at, text=paragraph
        ),
    )
    wanted = transform(digests, lambda digest: make_struct(hash=digest, at=-1, text=""))
    return bind(sort_array(concat(wanted, own)), those_after_their_digest)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """What two stored fingerprints alone tell: a struct like that of :func:`compare_texts`.

    Where they differ by more than their width can hold, ``complete`` is false, the lists have only some of the
    digests, and ``likeness`` is null. The struct is null if a fingerprint is, or if their widths differ.
    """

    def compare(tables: Column) -> Column:
        entries = aggregate(
            concat(tables["old"], tables["new"])["count"], lit(0), lambda a, b: a + b
        )
        return _comparison_result(
            _peel(_subtract(tables["old"], tables["new"]), _parse_width(old)),
            entries / _BANDS,
        )

    return when(
        _parse_width(old) == _parse_width(new),
        bind(make_struct(old=_parse_cells(old), new=_parse_cells(new)), compare),
    )


def compare_texts(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Compare the fingerprints of two texts, and ever larger ones until their difference peels completely.

    The struct has ``complete``, the ``width`` that sufficed, the sorted digests of the ``removed`` and the ``added``
    paragraphs, and ``likeness``: the share of the paragraphs of both texts that the other has too, 1 if there are none.
    """
    sketches = make_struct(old=_build_sketch(old, width), new=_build_sketch(new, width))
    return bind(sketches, lambda both: _reconcile(both["old"], both["new"], width))


def _split_paragraphs(text: Column) -> Column:
    return regexp_extract_all(sanitize_text(text), lit(_PARAGRAPH), 0)


def _build_sketch(text: Column, width: int) -> Column:
    """The ``table`` of a text, and its ``digests``, from which a larger one can be made."""
    return bind(
        paragraph_digests(text),
        lambda digests: make_struct(
            digests=digests, table=_build_table(digests, _long_literal(width))
        ),
    )


def _reconcile(old: Column, new: Column, width: int) -> Column:
    """Peel the difference of two sketches. A table with fewer cells than the texts differ in size cannot succeed."""
    widths = [
        width * _WIDTH_GROWTH_FACTOR**step
        for step in range(_MAX_WIDTH.bit_length())
        if width * _WIDTH_GROWTH_FACTOR**step <= _MAX_WIDTH
    ]
    old_size = size(old["digests"])
    new_size = size(new["digests"])

    def attempt(last: Column, wider: Column) -> Column:
        def table(sketch: Column) -> Column:
            return when(wider == width, sketch["table"]).otherwise(
                _build_table(sketch["digests"], wider)
            )

        is_needless = last["complete"] | (_BANDS * wider < F.abs(old_size - new_size))
        return when(is_needless, last).otherwise(
            _peel(_subtract(table(old), table(new)), wider)
        )

    untried = make_struct(
        complete=False,
        width=_long_literal(0),
        removed=_empty_digests(),
        added=_empty_digests(),
    )
    return _comparison_result(
        aggregate(array(*map(_long_literal, widths)), untried, attempt),
        old_size + new_size,
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _empty_digests() -> Column:
    return array().cast("array<long>")


def _checksum(digest: Column) -> Column:
    """A second hash, by which a cell that holds one digest is told from one whose several add up to a count of one."""
    return xxhash64(digest)


def _cell_updates(digests: Column, count: int, width: Column) -> Column:
    """What adding each digest ``count`` times, 1 or -1, does to its cells."""

    def in_band(digest: Column, band: Column) -> Column:
        cell = band * width + pmod(xxhash64(band, digest), width)
        return make_struct(
            cell=cell, count=count, digests=digest, checks=_checksum(digest)
        )

    bands = lit(list(range(_BANDS)))
    return flatten(
        transform(
            bands, lambda band: transform(digests, lambda digest: in_band(digest, band))
        )
    )


def _sum_cell_updates(entries: Column) -> Column:
    """The cells that entries add up to, without the empty ones."""

    def add(total: Column, entry: Column) -> Column:
        xored = {
            name: total[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
        }
        return make_struct(
            cell=total["cell"], count=total["count"] + entry["count"], **xored
        )

    def sum_runs(ordered: Column) -> Column:
        def ends_run(at: Column) -> Column:
            return ~get(ordered, at)["cell"].eqNullSafe(get(ordered, at + 1)["cell"])

        def totals(ends: Column) -> Column:
            def total(end: Column, run: Column) -> Column:
                start = coalesce(get(ends, run - 1) + 1, lit(0))
                last = get(ordered, end)
                several = aggregate(
                    sequence(start, end - 1),
                    last,
                    lambda so_far, at: add(so_far, ordered[at]),
                )
                return when(start == end, last).otherwise(several)

            return transform(ends, total)

        return bind(F.filter(positions(ordered), ends_run), totals)

    cells = bind(sort_array(entries), sum_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _build_table(digests: Column, width: Column) -> Column:
    return _sum_cell_updates(bind(digests, lambda each: _cell_updates(each, 1, width)))


def _subtract(table: Column, other: Column) -> Column:
    return _sum_cell_updates(
        concat(
            table,
            transform(other, lambda cell: cell.withField("count", -cell["count"])),
        )
    )


def _peel(difference: Column, width: Column) -> Column:
    def lone(cells: Column, count: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == _checksum(cell["digests"])),
        )
        return array_distinct(pure["digests"])

    def step(state: Column, _: Column) -> Column:
        def take_off(found: Column) -> Column:
            undone = _cell_updates(found["removed"], -1, width), _cell_updates(
                found["added"], 1, width
            )
            lists = {
                name: concat(state[name], found[name]) for name in ("removed", "added")
            }
            peeled = make_struct(
                cells=_sum_cell_updates(concat(state["cells"], *undone)),
                stuck=False,
                **lists,
            )
            progress = size(found["removed"]) + size(found["added"]) > 0
            return when(progress, peeled).otherwise(state.withField("stuck", lit(True)))

        found = make_struct(
            removed=lone(state["cells"], 1), added=lone(state["cells"], -1)
        )
        return when(state["stuck"] | (size(state["cells"]) == 0), state).otherwise(
            bind(found, take_off)
        )

    def finish(state: Column) -> Column:
        lists = {name: sort_array(state[name]) for name in ("removed", "added")}
        return make_struct(complete=size(state["cells"]) == 0, width=width, **lists)

    start = make_struct(
        cells=difference, stuck=False, removed=_empty_digests(), added=_empty_digests()
    )
    return aggregate(sequence(lit(1), lit(_PEELING_STEPS)), start, step, finish)


def _comparison_result(peeled: Column, paragraphs: Column) -> Column:
    def with_likeness(found: Column) -> Column:
        shared = paragraphs - size(found["removed"]) - size(found["added"])
        likeness = coalesce(try_divide(shared, paragraphs), lit(1.0))
        return found.withField("likeness", when(found["complete"], likeness))

    return bind(peeled, with_likeness)


def _written(table: Column, width: int) -> Column:
    def cell_text(cell: Column) -> Column:
        return concat_ws(
            ":",
            cell["cell"],
            cell["count"],
            F.hex(cell["digests"]),
            F.hex(cell["checks"]),
        )

    return concat_ws(" ", lit(str(width)), transform(table, cell_text))


def _parse_width(written: Column) -> Column:
    return substring_index(written, " ", 1).cast("long")


def _parse_cells(written: Column) -> Column:
    def cell(fields: Column) -> Column:
        digests, checks = (conv(fields[at], 16, -10).cast("long") for at in (2, 3))
        return make_struct(
            cell=fields[0].cast("long"),
            count=fields[1].cast("int"),
            digests=digests,
            checks=checks,
        )

    return transform(
        regexp_extract_all(written, lit(r" (\S+)")),
        lambda each: bind(split(each, ":"), cell),
    )
