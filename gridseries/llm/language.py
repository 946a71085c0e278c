"""Identify languages by Bayesian fusion of the text, the declared language and the host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gridseries.functions.sql import array_of, literal, struct_of
from gridseries.llm.hot_keys import salted_join
from gridseries.llm.language_model import UNDETERMINED, LanguageModel
from gridseries.llm.tables import let, checkpoint_df
from gridseries.operators.columns import derive_with_pushdown_barrier, require_columns

# The country-code top-level domains in which each language is dominant.
SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Levels of the host hierarchy, broadest first. Many countries register domains under labels such as "co".
_HOST_LEVEL_PATTERNS = {
    "suffix": r"(?<=\.)[^.\d][^.]*+$",
    "domain": r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.\d][^.]*+)$",
}


@dataclass(frozen=True)
class FusionConfig:
    """Settings for combining the language signals.

    Attributes:
        smoothing: The weight of the parent prior at each level, as a pseudo-count of documents.
        doubt: The uniform fraction mixed into every prior, so that unambiguous text outweighs any host.
        min_confidence: The minimum posterior probability required to keep a document.
    """

    smoothing: float = 10.0
    doubt: float = 0.02
    min_confidence: float = 0.65


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keys: tuple[str, ...] = ("doc_id",),
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``keys`` with ``language``, ``confidence``, ``text_language`` and ``kept``.

    The inputs are ``text`` and the optional ``declared`` (language code) and ``host`` columns. The posterior is
    proportional to the product of the text likelihood, the declared-language likelihood and the host prior.
    That prior is estimated from the other texts of the host, its domain, its suffix and the corpus. The
    reliability of declared languages is also estimated from the corpus.

    A text that is null, has no letters or matches none of the model's languages is ``und`` and not kept. Null
    hosts and null or unknown declared languages are ignored. Ties are broken by language name. Texts are
    scored in full, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    require_columns(df, (*keys, "text"), "documents")
    optional_columns = [
        f"lower({name if name in df.columns else 'string(NULL)'}) AS {name}"
        for name in ("declared", "host")
    ]
    scored = model.score(
        df.selectExpr(f"{struct_of(keys)} AS keys", "text", *optional_columns)
    )
    declared_pos = f"array_position({literal([code.lower() for code in model.languages])}, declared)"
    scored = checkpoint_df(
        scored.selectExpr(
            "keys",
            "text_scores",
            f"if({declared_pos} BETWEEN 1 AND {len(model.languages) - 1}, int({declared_pos}) - 1, NULL) AS declared",
            "host",
            f"if(array_min(text_scores) < 0, {_softmax('text_scores')}, NULL) AS vote",
        )
    )

    num_languages = len(model.languages)
    agreement = expr(
        "(coalesce(sum(vote[declared]), 0) + 4) / (count(vote[declared]) + 5)"
    )
    corpus_votes, reliability = scored.agg(
        _sum_votes("vote", num_languages), agreement
    ).first()
    with_host_votes = salted_join(
        scored, _aggregate_host_votes(scored, num_languages), ["host"], "keys", "left"
    )

    reliability = (1 - config.doubt) * reliability + config.doubt / num_languages
    declared_likelihood = f"CASE WHEN declared = i THEN {reliability} WHEN declared != i THEN {(1 - reliability) / max(num_languages - 1, 1)} END"
    prior = f"{1 - config.doubt} * prior[i] + {config.doubt / num_languages}"
    log_joint = f"transform(text_scores, (score, i) -> score + ln(({prior}) * coalesce({declared_likelihood}, 1)))"
    with_posterior = derive_with_pushdown_barrier(
        _with_prior(with_host_votes, corpus_votes, model, config),
        {"posterior": _softmax(log_joint)},
    )

    def select_top_language(scores: str) -> str:
        language = f"element_at({literal(model.languages)}, int(array_position({scores}, array_max({scores}))))"
        return f"if(vote IS NULL, {literal(UNDETERMINED)}, {language})"

    return with_posterior.selectExpr(
        "keys.*",
        f"{select_top_language('posterior')} AS language",
        "if(vote IS NULL, 0, array_max(posterior)) AS confidence",
        f"{select_top_language('text_scores')} AS text_language",
    ).selectExpr(
        "*",
        f"language != {literal(UNDETERMINED)} AND confidence >= {config.min_confidence} AS kept",
    )


def _sum_votes(votes: str, num_languages: int) -> Column:
    return expr(
        array_of(f"coalesce(sum({votes}[{i}]), 0)" for i in range(num_languages))
    )


def _aggregate_host_votes(scored: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per host, with vote totals at the host, domain and suffix levels."""
    level_columns = (
        f"nullif(regexp_extract(host, {literal(pattern)}, 0), '') AS {level}"
        for level, pattern in _HOST_LEVEL_PATTERNS.items()
    )
    hosts = checkpoint_df(
        scored.groupBy("host")
        .agg(_sum_votes("vote", num_languages).alias("host_votes"))
        .selectExpr("*", *level_columns)
    )
    for level in _HOST_LEVEL_PATTERNS:
        totals = hosts.groupBy(level).agg(
            _sum_votes("host_votes", num_languages).alias(f"{level}_votes")
        )
        hosts = checkpoint_df(salted_join(hosts, totals, [level], "host", "left"))
    return hosts


def _with_prior(
    df: DataFrame, corpus_votes: list[float], model: LanguageModel, config: FusionConfig
) -> DataFrame:
    """Add a ``prior`` column by Dirichlet smoothing down the host hierarchy, excluding the row's own vote."""

    def update_prior(parent_prior: str, level_votes: str) -> str:
        other_votes = (
            f"zip_with({level_votes}, vote, (total, own) -> greatest(total - own, 0))"
        )
        weights = f"zip_with({other_votes}, {parent_prior}, (seen, share) -> seen + {config.smoothing} * share)"
        return f"coalesce({_normalize_weights(weights)}, {parent_prior})"

    uniform_prior = literal([1 / len(model.languages)] * len(model.languages))
    matches_suffix = array_of(
        f"coalesce(int(array_contains({literal(['', *SUFFIXES.get(code, ())])}, suffix)), 0)"
        for code in model.languages
    )
    base_prior = _normalize_weights(
        f"zip_with({update_prior(uniform_prior, literal(corpus_votes))}, {matches_suffix}, (share, hint) -> share + hint)"
    )
    votes_by_level = array_of(
        f"{level}_votes" for level in (*_HOST_LEVEL_PATTERNS, "host")
    )
    return derive_with_pushdown_barrier(
        df,
        {
            "prior": f"aggregate({votes_by_level}, {base_prior}, (p, v) -> {update_prior('p', 'v')})"
        },
    )


def _normalize_weights(weights: str) -> str:
    total = "aggregate(weights, 0D, (subtotal, weight) -> subtotal + weight)"
    return let(
        "weights",
        weights,
        let("whole", total, "transform(weights, weight -> weight / whole)"),
    )


def _softmax(logits: str) -> str:
    return _normalize_weights(
        let(
            "logs",
            logits,
            let("top", "array_max(logs)", "transform(logs, value -> exp(value - top))"),
        )
    )
