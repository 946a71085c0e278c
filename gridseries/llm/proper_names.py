"""Telling names from other capitalized words by how the whole corpus writes them, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, upper

from gridseries.functions.sql import literal
from gridseries.llm.entities import PAIR_CONTEXTS, split_name_words
from gridseries.llm.hot_keys import salted_join
from gridseries.llm.tables import checkpoint_df
from gridseries.operators.columns import union_by_name

# A word of prose, not a part of an address or a path. One that is capitalized inside a sentence keeps its space.
_WORD_PATTERN = r"(?: (?=\p{Lu})(?<=[\p{L},;] ))?(?<![\p{L}\d._@/])\p{L}\p{Ll}++(?![\p{L}\d_@/]|\.\p{L})"
# A word is ordinary if this share of its uses is in lower case, and common if those are this share of all such uses.
_ORDINARY_SHARE, _COMMON_SHARE = 0.2, 0.001
# The greatest chance that two ordinary words were both never met in lower case, at which a pair needs no cue.
_DOUBT = 0.05


def find_name_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Each ``row_id`` with every ``word``, in capitals, that names a person in it.

    ``candidates`` has a text's ``sure`` name words, and its pairs of capitalized words by context. A pair is a name
    if neither word is ordinary in the ``texts``. Inside a sentence one of them may be, like Brown, unless it is common.
    Before two more such words, one that recurs but only ever opens a sentence counts as ordinary too.

    Absence says little where the texts hold only a small part of their language, so a pair also needs a cue unless
    the chance of a miss is low. Good and Turing's estimate of that, for one word, is the share of all lower-case
    uses that are a word's only one.
    """
    forms = (
        texts.selectExpr(
            f"explode(regexp_extract_all(text, {literal(_WORD_PATTERN)}, 0)) AS form"
        )
        .groupBy("form")
        .count()
    )
    kinds = {
        "plain": "form = lower(form)",
        "inside": "startswith(form, ' ')",
        "total": "true",
    }
    tallies = (
        expr(f"sum(if({is_counted}, count, 0)) AS {name}")
        for name, is_counted in kinds.items()
    )
    uses = checkpoint_df(
        forms.groupBy(expr("upper(ltrim(form)) AS word")).agg(*tallies)
    )
    singles, tokens = uses.selectExpr(
        "count_if(plain = 1)", "coalesce(sum(plain), 0)"
    ).first()
    is_telling = tokens > 0 and (singles / tokens) ** 2 <= _DOUBT
    marked = uses.withColumn("is_ordinary", expr(f"plain >= {_ORDINARY_SHARE} * total"))
    doubtful = marked.where("is_ordinary OR inside = 0 AND total > 1").select(
        "word", "plain", "is_ordinary"
    )

    pairs = union_by_name(
        candidates.selectExpr(
            "row_id", f"explode({context}_pairs) AS pair", f"'{context}' AS context"
        )
        for context in (PAIR_CONTEXTS if is_telling else ["cued"])
    )
    words = pairs.selectExpr(
        "*",
        f"explode(transform({split_name_words('pair')}, word -> upper(word))) AS word",
    )
    by_pair = salted_join(words, doubtful, ["word"], "row_id", "left").groupBy(
        *pairs.columns
    )
    is_name = f"""count_if(is_ordinary OR context = 'leading' AND NOT is_ordinary)
        <= if(context = 'inner' AND max(plain) < {_COMMON_SHARE * tokens}, 1, 0) AS is_name"""
    judged = by_pair.agg(collect_set("word").alias("words"), expr(is_name))
    guessed = judged.where("is_name AND size(words) = 2").select("row_id", "words")
    named = guessed.union(candidates.select("row_id", "sure")).selectExpr(
        "row_id", "explode(words) AS word"
    )
    return named.withColumn("word", upper("word")).distinct()
