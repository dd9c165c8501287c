"""City and category expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 top-level business categories, highest priority first. A business's
# primary category is the first of these found among its tags.
TOP_LEVEL_CATEGORIES = (
    "Restaurants",
    "Food",
    "Nightlife",
    "Shopping",
    "Beauty & Spas",
    "Event Planning & Services",
    "Arts & Entertainment",
    "Active Life",
    "Hotels & Travel",
    "Health & Medical",
    "Local Services",
    "Pets",
    "Automotive",
    "Home Services",
    "Professional Services",
    "Public Services & Government",
    "Education",
    "Financial Services",
    "Local Flavor",
)

# Category given to businesses without any top-level tag.
OTHERS = "Others"

# Tags that put a business into the engaged-review graph: the top-level
# categories and the literal fallback tag.
GRAPH_TAGS = TOP_LEVEL_CATEGORIES + (OTHERS,)

DEFAULT_CITY = "toronto"


def in_city(city: Column | str = "city", name: str = DEFAULT_CITY) -> Column:
    """Case-insensitive substring match on the city name; a null city never matches."""
    column = F.col(city) if isinstance(city, str) else city
    return F.lower(column).contains(name.lower())


def primary_category(
    tags: Column | str = "categories",
    priority: Sequence[str] = TOP_LEVEL_CATEGORIES,
    default: str = OTHERS,
) -> Column:
    """First entry of ``priority`` present as an exact tag, else ``default``.

    Tag order does not matter and matching is case-sensitive. A null or empty
    list gives ``default``.
    """
    column = F.col(tags) if isinstance(tags, str) else tags
    expr = None
    for category in priority:
        hit = F.coalesce(F.array_contains(column, F.lit(category)), F.lit(False))
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return expr.otherwise(F.lit(default))


def has_any_tag(tags: Column | str, allowed: Sequence[str]) -> Column:
    """True when the list holds at least one allowed tag exactly; null lists give false."""
    column = F.col(tags) if isinstance(tags, str) else tags
    allowed_array = F.array(*[F.lit(t) for t in allowed])
    return F.coalesce(F.size(F.array_intersect(column, allowed_array)) > 0, F.lit(False))


def segment_model(segment: Column | str = "segment") -> Column:
    """Model name for a request segment: exactly "Restaurants" picks the restaurant model."""
    column = F.col(segment) if isinstance(segment, str) else segment
    return F.when(column == F.lit("Restaurants"), F.lit("restaurants")).otherwise(F.lit("all"))
