"""Identify table references in view SQL.

The SQL is tokenized into one row per token. Window functions over each view then compute every
token's parenthesis depth and enclosing clause. A name is a table reference if it starts an item in
a FROM clause, is not a function call or path, and is not shadowed by a CTE in scope.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaferry.conventions import TABLE_KEY
from metaferry.functions.names import strip_backticks
from metaferry.functions.text import first_matching_label

IDENTIFIER = r"(?:(?:`[^`]*+`)++|[\p{L}\p{N}_]++)"
DOT = r"\s*+\.\s*+"

_QUALIFIED_NAME = rf"{IDENTIFIER}(?:{DOT}{IDENTIFIER})*+"
_NUMBER_OR_PATH = rf"\A(?:[\d.]+\z|\w+{DOT}`[^`]*/)"
_STRING_LITERAL = (
    r"""[rR]'[^']*+'|[rR]"[^"]*+"|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
)
# A regex cannot match arbitrary nesting. Comments nested past this limit count as unterminated.
_COMMENT = reduce(
    lambda inner, _: rf"/\*(?:[^*/]++|\*(?!/)|/(?!\*)|{inner})*+\*/", range(16), "(?!)"
)
_TOKEN = rf"(?s)((?:\s++|--[^\r\n]*+|{_COMMENT})*+)({_STRING_LITERAL}|{_QUALIFIED_NAME}|/\*|.|\z)"
_UNTERMINATED_DELIMITERS = ["'", '"', "`", "/*"]

_FUNCTIONS_WITH_FROM = ["EXTRACT", "OVERLAY", "SUBSTR", "SUBSTRING", "TRIM"]
_NON_FROM_CLAUSES = ["SELECT", "WHERE", "BY", "HAVING", "UNION", "INTERSECT", "EXCEPT"]
_NON_TABLE_KEYWORDS = ["SELECT", "WITH", "VALUES", "LATERAL", "FROM", "TABLE"]


def tokenize_views(views: DataFrame) -> DataFrame:
    """Split `view_text` into `tokens` of `(gap, text, is_table)`; `is_cut_off` flags truncation.

    `gap` holds the whitespace and comments before a token, so tokenization is lossless.
    """
    gaps, texts = (
        F.regexp_extract_all("view_text", F.lit(_TOKEN), group) for group in (1, 2)
    )
    token_array = F.arrays_zip(gaps.alias("gap"), texts.alias("text"))
    tokens = views.select(
        *TABLE_KEY, F.posexplode_outer(token_array).alias("place", "token")
    )
    tokens = _add_clause_context(tokens.select(*TABLE_KEY, "place", "token.*"))

    word = F.col("word")
    prev_word = F.col("before")
    text = F.col("text")
    starts_from_item = (F.col("clause") == "FROM") & (
        F.col("follows_from") | prev_word.isin(",", "(")
    )
    is_name = (
        text.rlike(rf"\A{_QUALIFIED_NAME}\z")
        & ~text.rlike(_NUMBER_OR_PATH)
        & ~word.isin(_NON_TABLE_KEYWORDS)
    )
    is_relation = (
        (starts_from_item | (prev_word == "TABLE")) & is_name & (F.col("after") != "(")
    )
    is_cte_name = (F.col("clause") == "WITH") & prev_word.isin("WITH", "RECURSIVE", ",")
    tokens_per_view = tokens.groupBy(*TABLE_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct("place", "gap", text, is_relation.alias("is_read")))
        ),
        F.collect_list(
            F.when(is_cte_name, F.struct(text, "known_from", "known_until"))
        ),
        F.bool_or(text.isin(_UNTERMINATED_DELIMITERS))
        | (F.max_by("depth", "place") != 0),
    )

    def classify_token(token: Column) -> Column:
        def shadows_token(cte: Column) -> Column:
            is_in_scope = token["place"].between(cte["known_from"], cte["known_until"])
            return is_in_scope & (
                _normalize_identifier(cte["text"])
                == _normalize_identifier(token["text"])
            )

        is_table = F.when(
            token["is_read"], ~F.exists("defined", shadows_token)
        ).otherwise(False)
        return token.withField("is_table", is_table).dropFields("place", "is_read")

    tokenized_views = tokens_per_view.toDF(
        *TABLE_KEY, "tokens", "defined", "is_cut_off"
    )
    return tokenized_views.select(
        *TABLE_KEY, F.transform("tokens", classify_token).alias("tokens"), "is_cut_off"
    )


def _add_clause_context(tokens: DataFrame) -> DataFrame:
    """Add each token's adjacent tokens, enclosing clause, and the scope it would have as a CTE."""
    word = F.col("word")
    prev_word = F.col("before")
    position = F.col("place")
    view_window = Window.partitionBy(*TABLE_KEY).orderBy(position)
    depth_window = Window.partitionBy(*TABLE_KEY, "depth").orderBy(position)
    block_window = Window.partitionBy(*TABLE_KEY, "opening")

    is_comparison = (prev_word == "DISTINCT") & F.lag(word, 2, "").over(
        view_window
    ).isin("IS", "NOT")
    is_argument = F.coalesce(
        F.col("opening.before").isin(_FUNCTIONS_WITH_FROM), F.lit(False)
    )
    starts_from_clause = (word == "JOIN") | (
        (word == "FROM") & ~is_comparison & ~is_argument
    )
    starts_window_clause = (word == "WINDOW") & (F.col("after_next") == "AS")
    is_lateral_view = (word == "VIEW") & (prev_word == "LATERAL")
    clause = first_matching_label(
        {
            "FROM": F.col("opens_from") | ((word == "(") & F.col("follows_from")),
            "WITH": word == "WITH",
            "OTHER": word.isin("(", *_NON_FROM_CLAUSES)
            | starts_window_clause
            | is_lateral_view,
        }
    )
    ends_definition = (word == ")") & (F.lag(word).over(depth_window) == "AS")
    is_recursive = F.bool_or((word == "RECURSIVE") & (prev_word == "WITH")).over(
        block_window
    )
    next_definition_end = F.min(F.when(F.col("ends_definition"), position)).over(
        block_window.orderBy(position.desc())
    )
    context_columns = {
        "word": F.upper("text"),
        "before": F.lag(word, 1, "").over(view_window),
        "after": F.lead(word, 1, "").over(view_window),
        "after_next": F.lead(word, 2, "").over(view_window),
        "depth": F.count_if(word == "(").over(view_window)
        - F.count_if(word == ")").over(view_window),
        "opening": F.last(
            F.when(word == "(", F.struct(position, prev_word)), True
        ).over(depth_window),
        "opens_from": starts_from_clause,
        "in_opening": F.last(F.when(word != "(", F.col("opens_from")), True).over(
            view_window
        ),
        "follows_from": F.lag("in_opening", 1, False).over(view_window),
        "clause": F.last(clause, True).over(depth_window),
        "ends_definition": ends_definition,
        "known_from": F.when(is_recursive, position).otherwise(next_definition_end),
        "known_until": F.max(position).over(block_window),
    }
    return reduce(
        lambda df, named_expr: df.withColumn(*named_expr),
        context_columns.items(),
        tokens,
    )


def _normalize_identifier(name: Column) -> Column:
    return F.lower(strip_backticks(name))
