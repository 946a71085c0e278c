"""Detect secrets in text and link credential parts that are not sensitive on their own.

A credential has up to three parts: an identifier, a secret and an endpoint. Some patterns are distinctive
enough to report alone. Others, such as a bare 40-character key or a user name, are reported only near a
complementary part. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridseries.functions.sql import array_of, is_one_of, literal
from gridseries.llm.tables import let, checkpoint_df, select_texts


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential part. Matches are leftmost and non-overlapping.

    Attributes:
        kind: The name that its spans are reported under.
        role: ``identifier``, ``secret`` or ``endpoint``.
        pattern: A Java regular expression that never matches the empty string.
        is_weak: Whether a match is reported only when linked to a complementary part.
        accepts: A SQL predicate that the ``matched`` text must satisfy.
        clues: Prefilter substrings. Every match contains at least one, so texts with none are skipped.
    """

    kind: str
    role: str
    pattern: str
    is_weak: bool = False
    accepts: str = "true"
    clues: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_VALUE_LENGTH = f"length(regexp_extract(matched, {literal(_ASSIGNMENT)}, 2))"
_IS_HIGH_ENTROPY = """matched RLIKE '[a-z]' AND matched RLIKE '[A-Z]' AND matched RLIKE '[0-9]'
    AND size(array_distinct(split(matched, ''))) >= 16"""
_ASSIGNMENT_CHARS = (":", "=")
# The parts of "scheme://user:password@host". Angle brackets and braces are excluded because they mark placeholders.
_URL_USER = r"[\w.%+-]{0,64}"
_URL_PASSWORD = r"[^\s/@<>{}]{1,256}"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        _ASSIGNMENT,
        accepts=f"{_VALUE_LENGTH} >= 6",
        clues=_ASSIGNMENT_CHARS,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    Detector("hex", "secret", "[0-9a-f]{24,}"),
    Detector(
        "short_assign",
        "secret",
        _ASSIGNMENT,
        is_weak=True,
        accepts=f"{_VALUE_LENGTH} < 6",
        clues=_ASSIGNMENT_CHARS,
    ),
    Detector(
        "bare_key",
        "secret",
        "[A-Za-z0-9+/_-](?<![A-Za-z0-9+/_-]{2})[A-Za-z0-9+/_-]{27,}+={0,2}",
        is_weak=True,
        accepts=_IS_HIGH_ENTROPY,
        clues=tuple("0123456789"),
    ),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_OPERATOR}[\w.@-]{{2,}}",
        is_weak=True,
        clues=_ASSIGNMENT_CHARS,
    ),
    Detector(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.-]{{2,}}+(?!://)(?::\d+)?",
        is_weak=True,
        clues=_ASSIGNMENT_CHARS,
    ),
    Detector(
        "service_url",
        "endpoint",
        r"(?i)\b(?:(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|s3a?|ldaps?|smtps?)://"
        r"""|https?://(?:api|auth|login|s3)[.-])[^\s"'<>]*[\w/]""",
        is_weak=True,
        clues=("://",),
    ),
    Detector(
        "url_user",
        "identifier",
        rf"(?<=://)(?!:){_URL_USER}(?=:{_URL_PASSWORD}@)",
        is_weak=True,
        clues=("://",),
    ),
    Detector(
        "url_password",
        "secret",
        rf"(?<=:)(?<=://{_URL_USER}:){_URL_PASSWORD}(?=@)",
        is_weak=True,
        accepts="matched RLIKE '[^*]'",
        clues=("://",),
    ),
    Detector(
        "url_host",
        "endpoint",
        rf"(?<=@)(?<=://{_URL_USER}:{_URL_PASSWORD}@)[\w.-]*\w(?::\d+)?",
        is_weak=True,
        clues=("://",),
    ),
    Detector(
        "bearer",
        "secret",
        r"[Bb]earer [\w.~+/-]{12,}+=*",
        is_weak=True,
        accepts="matched RLIKE '[0-9]'",
        clues=("Bearer ", "bearer "),
    ),
)

_SCOPE_END = Detector("scope_end", "", r"\n[\x20\t\r]*\n", clues=("\n",))


def find_credentials(
    docs: DataFrame, reach: int = 256, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``role``, ``start``, ``end`` and ``is_linked``.

    Offsets are zero-based, end-exclusive and in code points; the secret itself is not returned. A secret is
    linked to an identifier or endpoint in the same paragraph that does not overlap it and is at most
    ``reach`` characters away. Weak parts are reported only when linked.

    Texts are scanned in full, and null or empty ones have no findings. Rows with a null id are dropped,
    duplicate rows are reported once, other columns are ignored, and empty input returns no rows.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    parts = checkpoint_df(_find_credential_parts(select_texts(docs), detectors))
    is_weak = is_one_of(
        "kind", [detector.kind for detector in detectors if detector.is_weak]
    )
    return (
        parts.join(
            _find_linked_parts(parts, reach), ["doc_id", "kind", "start"], "left"
        )
        .selectExpr(
            "doc_id",
            "kind",
            "role",
            "start",
            "`end`",
            "is_linked IS NOT NULL AS is_linked",
        )
        .where(f"is_linked OR NOT {is_weak}")
    )


def _extract_matches(detector: Detector) -> str:
    """Build SQL for the detector's matches in ``text``, with ``advance`` as the distance between match ends."""
    pattern = literal(detector.pattern)
    prefilter = (
        " OR ".join(
            f"contains(text, {literal(substring)})" for substring in detector.clues
        )
        or "true"
    )
    match_structs = f"""transform(found, (matched, place) -> named_struct(
        'kind', {literal(detector.kind)}, 'role', {literal(detector.role)}, 'place', place, 'width', length(matched),
        'advance', length(gaps[place]) + length(matched), 'is_accepted', {detector.accepts}))"""
    with_gaps = let("gaps", f"split(text, {pattern})", match_structs)
    matches = f"if({prefilter}, regexp_extract_all(text, {pattern}, 0), array())"
    return let("found", matches, f"if(size(found) = 0, array(), {with_gaps})")


def _find_credential_parts(
    texts: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return the span and paragraph index of each accepted match.

    Only deduplicated match metadata is shuffled, not the text.
    """
    candidates = f"flatten({array_of(map(_extract_matches, detectors))})"
    matches = let(
        "parts",
        candidates,
        f"if(size(parts) = 0, parts, concat(parts, {_extract_matches(_SCOPE_END)}))",
    )
    is_scope_end = f"kind = {literal(_SCOPE_END.kind)}"
    return (
        texts.selectExpr("doc_id", f"inline({matches})")
        .distinct()
        .repartition("doc_id")
        .selectExpr(
            "*", "sum(advance) OVER (PARTITION BY doc_id, kind ORDER BY place) AS `end`"
        )
        .selectExpr(
            "*",
            f"count_if({is_scope_end}) OVER (PARTITION BY doc_id ORDER BY `end`) AS scope",
        )
        .where(f"is_accepted AND NOT {is_scope_end}")
        .selectExpr(
            "doc_id", "scope", "kind", "role", "`end` - width AS start", "`end`"
        )
    )


def _find_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Find parts with a complementary part nearby, using a range join on bins of ``reach`` characters.

    Each bin holds a bounded number of parts, so the cost is linear in text length even for a credential dump.
    """
    boundary_bins = f"array_distinct(array(start div {reach}, `end` div {reach}))"
    nearby_bins = f"array_distinct(flatten(transform({boundary_bins}, cell -> sequence(cell - 1, cell + 1))))"
    left = parts.selectExpr("*", f"explode({nearby_bins}) AS cell").alias("part")
    right = parts.selectExpr("*", f"explode({boundary_bins}) AS cell").alias("other")
    join_condition = expr(
        f"""
        part.doc_id = other.doc_id AND part.scope = other.scope AND part.cell = other.cell
        AND (part.role = 'secret') != (other.role = 'secret')
        AND greatest(part.start - other.`end`, other.start - part.`end`) BETWEEN 0 AND {reach}"""
    )
    linked = left.join(right, join_condition, "left_semi")
    return linked.selectExpr("doc_id", "kind", "start", "true AS is_linked").distinct()
