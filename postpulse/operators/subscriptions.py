"""Match posts against a table of subscriptions with a single equi-join.

To avoid a cross join, both sides are exploded into routes: (``route``, ``target``) join keys.
A post's routes come from the subscriptions whose terms it contains, its coarse grid cell and its
language. Each subscription emits the routes it can match on, and the two sides are joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from postpulse.frames import broadcast_if_small
from postpulse.operators.filters import is_inside_box
from postpulse.operators.matching import TermIndex
from postpulse.presets import Box

MAX_BROADCAST_ROUTES = 200_000

_CELL_DEGREES = 10
# Most posts share a language, so the language and catch-all routes are salted to avoid skew.
_SALT_BUCKETS = 64
_CELL, _LANGUAGE, _ANY, _TERM = range(4)


class Subscriptions:
    """A subscription index, built once and reused across tables or batches of posts.

    ``limits`` are forwarded to :class:`TermIndex`.
    """

    def __init__(self, table: DataFrame, **limits: int):
        table = _normalize_subscriptions(table)
        terms = table.select(explode("terms"), "subscription_id").toDF("term", "value")
        self._index = TermIndex(terms, **limits)
        routes = table.select(
            "subscription_id", "languages", "box", inline(_subscription_routes())
        )
        self._kinds = [
            route for (route,) in routes.select("route").distinct().collect()
        ]
        self._routes = broadcast_if_small(routes, MAX_BROADCAST_ROUTES)

    def match(
        self, posts: DataFrame, id_column: str, once_per_post: bool = False
    ) -> DataFrame:
        """Match posts as in :func:`match_subscriptions`, identifying them by ``id_column``."""
        posts = self._index.add_matches(posts, "text", "term_hits")
        posts = posts.select(
            id_column, "lang", "lon", "lat", "term_hits", _salt_bucket().alias("lane")
        )
        if once_per_post:
            posts = posts.distinct()
        post_routes = _explode_post_routes(posts).where(col("route").isin(self._kinds))
        candidates = post_routes.join(self._routes, ["route", "target"])

        matches_term = array_contains("term_hits", col("subscription_id"))
        matches_location = is_inside_box(col("box"))
        is_language_listed = coalesce(
            array_contains("languages", col("lang")), lit(False)
        )
        matches_language = (size("languages") == 0) | is_language_listed
        # A post matching by both term and location joins twice; keep only the term route.
        is_match = (
            when(col("route") == _TERM, True)
            .when(col("route") == _CELL, matches_location & ~matches_term)
            .otherwise(matches_language)
        )
        return candidates.where(is_match).select(
            "subscription_id",
            id_column,
            matches_term.alias("by_term"),
            matches_location.alias("by_place"),
            matches_language.alias("language_fits"),
        )


def match_subscriptions(
    posts: DataFrame,
    subscriptions: DataFrame,
    once_per_post: bool = False,
    **limits: int,
) -> DataFrame:
    """Return one row per post and subscription matching by term or location, in any language.

    A subscription with neither terms nor a bounding box instead matches every post in its
    languages. Output columns are ``subscription_id``, ``post_id``, ``by_term``, ``by_place`` and
    ``language_fits``. If ``once_per_post`` is set, posts are deduplicated.
    """
    return Subscriptions(subscriptions, **limits).match(posts, "post_id", once_per_post)


def _salt_bucket() -> Column:
    return pmod(F.hash("text"), _SALT_BUCKETS)


def _normalize_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Drop null and empty terms, and convert null arrays to empty and NaN box bounds to null."""
    bounds = [nanvl(col("box")[field], lit(None)).alias(field) for field in Box._fields]
    return subscriptions.select(
        "subscription_id",
        F.filter(coalesce("terms", array()), lambda term: term != "").alias("terms"),
        coalesce("languages", array()).alias("languages"),
        when(col("box").isNotNull(), struct(*bounds)).alias("box"),
    )


def _explode_post_routes(posts: DataFrame) -> DataFrame:
    """Explode each post into its routes: grid cell, language, catch-all, then each term match."""
    has_location = col("lon").isNotNull() & col("lat").isNotNull()
    cell = when(
        has_location, _cell_id(_grid_index(col("lon")), _grid_index(col("lat")))
    )
    targets = concat(array(cell, xxhash64("lang", "lane"), "lane"), "term_hits")
    routes = posts.select("*", posexplode(targets).alias("route", "target"))
    return routes.withColumn("route", least("route", lit(_TERM)))


def _routes(route: int, targets: Column, condition: Column) -> Column:
    routes = transform(
        targets,
        lambda target: struct(
            lit(route).alias("route"), target.cast("bigint").alias("target")
        ),
    )
    return when(condition, routes).otherwise(array())


def _subscription_routes() -> Column:
    box = col("box")
    columns = sequence(_grid_index(box.west), _grid_index(box.east))
    rows = sequence(_grid_index(box.south), _grid_index(box.north))
    cells = flatten(
        transform(columns, lambda x: transform(rows, lambda y: _cell_id(x, y)))
    )
    salts = sequence(lit(0), lit(_SALT_BUCKETS - 1))
    salted_keys = transform(
        "languages", lambda lang: transform(salts, lambda salt: xxhash64(lang, salt))
    )
    language_keys = array_distinct(flatten(salted_keys))
    is_language_only = (size("terms") == 0) & box.isNull()
    return concat(
        _routes(_TERM, array("subscription_id"), size("terms") > 0),
        _routes(_CELL, cells, (box.west <= box.east) & (box.south <= box.north)),
        _routes(_LANGUAGE, language_keys, is_language_only),
        _routes(_ANY, salts, is_language_only & (size("languages") == 0)),
    )


def _grid_index(degrees: Column) -> Column:
    """Map a coordinate to a grid index, clamping it so a box spans at most 37 x 37 cells."""
    return floor((least(greatest(degrees, lit(-180)), lit(180)) + 180) / _CELL_DEGREES)


def _cell_id(column: Column, row: Column) -> Column:
    return column * (360 // _CELL_DEGREES + 1) + row
