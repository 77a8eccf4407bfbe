"""Near-duplicate line removal by edit distance, implemented in pure Spark SQL.

Two strings within ``k`` edits become equal when at most ``k`` characters are deleted from each
(Bocek et al., 2007). Each line emits its hashed deletion variants as join keys, and the resulting
candidate pairs are verified by edit distance. Two lossless filters run first: identical lines are
deduplicated, and lines that share no long segment with another line skip variant generation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs, let, literal
from textinfer.llm.tables import (
    Workspace,
    select_id_and_text,
    salted_join,
    shuffle_hash_join,
    materialize_result,
    scratch_space,
)
from textinfer.llm.words import NOT_SPACE
from textinfer.partitioning import repartition_if_small

# Long lines are hashed and compared in chunks of this many characters.
CHUNK_CHARS = 32

_LINES_EXPR = f"split(text, {literal('\n')})"


def _segment_keys(line: str, length: str, max_edits: int) -> str:
    """Build SQL for blocking keys such that lines within ``max_edits`` share at least one key.

    The shorter line of a pair is split into ``max_edits + 1`` segments, so at least one is unedited.
    The first and last segments are anchored to the line ends; the others may shift by ``max_edits``.
    """
    keys = []
    for shorter_length in (
        f"greatest({length} - {length_diff}, 0)" for length_diff in range(max_edits + 1)
    ):
        size = f"int({shorter_length} div {max_edits + 1})"
        segments = [
            (0, f"left({line}, {size})"),
            (max_edits, f"right({line}, {size})"),
        ] + [
            (
                index,
                f"substr({line}, greatest({index} * {size} + {shift} + 1, 1), {size})",
            )
            for index in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        keys += [
            f"xxhash64({shorter_length}, {index}, {segment})"
            for index, segment in segments
        ]
    return f"array_distinct(array({', '.join(keys)}))"


def _chunk_hash(chunk: str) -> str:
    return f"if({chunk} = '', 0L, xxhash64(chunk_no, {chunk}))"


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``place, variant, cuts``: line position, variant hash and hash of the deleted offsets.

    A string's hash is the XOR of its chunk hashes. The last deletion leaves earlier chunks unchanged
    and shifts later ones by one character, so it takes constant time regardless of line length.
    """
    variants = lines.selectExpr("place", "line", "0L AS cuts")
    for _ in range(max_edits - 1):
        variants = variants.selectExpr(
            "*", "explode(sequence(0, length(line))) AS cut"
        ).selectExpr(
            "place",
            "if(cut = 0, line, overlay(line, '', cut, 1)) AS line",
            "xxhash64(cuts, cut) AS cuts",
        )
    lookahead_pattern = literal(
        f"(?s)(?=(.{{1,{CHUNK_CHARS + 1}}})).{{1,{CHUNK_CHARS}}}"
    )
    chunks_expr = f"regexp_extract_all(line, {lookahead_pattern})"
    chunks = variants.selectExpr(
        "place", "cuts", f"posexplode({chunks_expr}) AS (chunk_no, wide)"
    )
    base_hash = _chunk_hash(f"left(wide, {CHUNK_CHARS})")
    shifted_hash = _chunk_hash("substr(wide, 2)")
    window_spec = "PARTITION BY place, cuts ORDER BY chunk_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_window = f"OVER ({window_spec} CURRENT ROW)"
    full_window = f"OVER ({window_spec} UNBOUNDED FOLLOWING)"
    hashed_chunks = chunks.selectExpr(
        "*",
        f"bit_xor({base_hash}) {full_window} AS uncut",
        f"bit_xor({base_hash} ^ {shifted_hash}) {running_window} ^ {base_hash} ^ bit_xor({shifted_hash}) {full_window} AS others",
    )
    deletion_offsets = f"explode(sequence(least(chunk_no, 1), least(length(wide), {CHUNK_CHARS}))) AS cut"
    edited_hash = _chunk_hash("overlay(wide, '', cut, 1)")
    return hashed_chunks.selectExpr("*", deletion_offsets).selectExpr(
        "place",
        f"if(cut = 0, uncut, others ^ {edited_hash}) AS variant",
        "xxhash64(cuts, chunk_no, cut) AS cuts",
    )


def _strip_common_prefix_and_reverse(pair: str) -> str:
    """Build SQL that strips the common leading whole chunks from two strings and reverses both."""
    a, b = (
        f"regexp_extract_all({pair}[{i}], '(?s).{{{CHUNK_CHARS}}}', 0)" for i in (0, 1)
    )
    chunk_matches = f"array_append(zip_with({a}, {b}, (x, y) -> x <=> y), false)"
    prefix_length = f"int(array_position({chunk_matches}, false) - 1) * {CHUNK_CHARS}"
    return let(
        "common",
        prefix_length,
        f"transform({pair}, s -> reverse(substr(s, common + 1)))",
    )


def _is_within_edit_distance(first: str, second: str, max_edits: int) -> str:
    """Build the edit distance predicate, trimming common affixes since its cost is quadratic."""
    without_prefix = _strip_common_prefix_and_reverse(f"array({first}, {second})")
    trimmed = let("tails", without_prefix, _strip_common_prefix_and_reverse("tails"))
    return let(
        "middles", trimmed, f"levenshtein(middles[0], middles[1], {max_edits}) >= 0"
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    """Return the positions of distinct lines that are within ``max_edits`` of an earlier line.

    Lines that produce the same variant from the same deletions align identically with any third
    line, so the earliest represents the group. This avoids generating all pairs of similar lines.
    """
    variant_window = "OVER (PARTITION BY variant)"
    variants = _generate_deletion_variants(lines, max_edits).selectExpr(
        "*", f"min(place) {variant_window} != max(place) {variant_window} AS is_shared"
    )
    shared_variants = workspace.store(variants.filter("is_shared"))
    representatives = shared_variants.groupBy("variant", "cuts").agg(
        F.min("place").alias("earlier")
    )
    pairs = (
        shared_variants.select("variant", "place")
        .distinct()
        .join(representatives.drop("cuts").distinct(), "variant")
        .filter("earlier < place")
        .select("place", "earlier")
        .distinct()
    )
    text_pairs = pairs.join(lines, "place").join(
        lines.toDF("earlier", "earlier_line"), "earlier"
    )
    return text_pairs.filter(
        _is_within_edit_distance("line", "earlier_line", max_edits)
    ).select("place")


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``place, line`` for the distinct lines that share a segment with another line."""
    segments = distinct_lines.selectExpr(
        "first AS place", "explode(segments) AS segment"
    )
    shared_segments = segments.groupBy("segment").count().filter("count > 1")
    matches_by_doc = salted_join(segments, shared_segments, "segment", "place").groupBy(
        "place.doc_id"
    )
    candidate_positions = workspace.store(
        matches_by_doc.agg(F.collect_set("place").alias("places"))
    )
    lookup_expr = (
        "transform(places, p -> struct(p AS place, get(lines, p.line_no) AS line))"
    )
    lines = shuffle_hash_join(texts, candidate_positions, "doc_id", "inner").selectExpr(
        f"inline({let('lines', _LINES_EXPR, lookup_expr)})"
    )
    return lines.groupBy("place").agg(F.min("line").alias("line"))


def find_repeated_lines(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", max_edits: int = 1
) -> DataFrame:
    """Return ``doc_id, removed_lines``: the zero-based numbers of lines that duplicate earlier ones.

    Lines are ordered by document ID, then by line number. A line is a duplicate if an earlier line
    is within a Levenshtein distance of ``max_edits`` code points. A line of length ``n`` has about
    ``n ** max_edits`` variants, so keep ``max_edits`` small.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    texts = select_id_and_text(docs, key, text)
    lines = repartition_if_small(texts).selectExpr(
        "doc_id", f"posexplode({_LINES_EXPR}) AS (line_no, line)"
    )
    with scratch_space(docs.sparkSession) as workspace:
        hashed_lines = workspace.store(
            lines.filter(F.col("line").rlike(NOT_SPACE)).selectExpr(
                "struct(doc_id, line_no) AS place",
                "unhex(sha2(line, 256)) AS digest",
                f"{_segment_keys('line', 'length(line)', max_edits)} AS segments",
            )
        )
        agg_exprs = parse_exprs(
            "min(place) AS first", "first(segments) AS segments", "count(*) AS copies"
        )
        distinct_lines = workspace.store(hashed_lines.groupBy("digest").agg(*agg_exprs))
        duplicate_digests = distinct_lines.filter("copies > 1").select(
            "digest", "first"
        )
        occurrences = salted_join(hashed_lines, duplicate_digests, "digest", "place")
        duplicates = occurrences.filter("place > first").select("place")
        if max_edits:
            candidates = workspace.store(
                _find_candidate_lines(texts, distinct_lines, workspace)
            )
            duplicates = duplicates.unionByName(
                _find_near_duplicate_lines(candidates, max_edits, workspace)
            )
        line_numbers = F.sort_array(F.collect_set("place.line_no")).alias(
            "removed_lines"
        )
        return materialize_result(
            duplicates.groupBy("place.doc_id").agg(line_numbers), "repeated-lines"
        )


def remove_repeated_lines(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", max_edits: int = 1
) -> DataFrame:
    """Remove duplicate lines and return ``doc_id, n_lines, removed_lines, text`` for each row.

    Lines are split on line feeds and may be of any length. Duplicates are detected on the input, so
    a line is removed even if the line it matches is also removed. Blank lines are always kept. Null
    text stays null and has zero lines. Rows with a null ID are dropped. Rows that share an ID form
    one document: a repeated row does not duplicate itself, and each loses the same line numbers.
    """
    duplicates = find_repeated_lines(docs, key=key, text=text, max_edits=max_edits)
    annotated = shuffle_hash_join(
        select_id_and_text(docs, key, text), duplicates, "doc_id", "left"
    ).selectExpr(
        "doc_id",
        f"{_LINES_EXPR} AS lines",
        "coalesce(removed_lines, array()) AS removed_lines",
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), n -> lines[n])"
    return annotated.selectExpr(
        "doc_id",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "removed_lines",
        f"nvl2(lines, array_join({retained_lines}, {literal('\n')}), NULL) AS text",
    )
