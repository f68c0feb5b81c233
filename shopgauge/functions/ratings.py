"""Review filters and rating calculations."""

from shopgauge.functions.sql import literal, value_if

REVIEW_COUNTS = (
    "reviews_rated",
    "reviews_total",
    "order_reviews_total",
    "reviews_positive",
)
SCORES = ("fast", "accord", "quality", "attitude")
RATINGS = (*SCORES, "overall")

VISIBLE = "status = 0"
POSITIVE = "level >= 4"
# A score of 0 means that the buyer left it unrated.
EXPLICITLY_RATED = "(level != 0 AND quality != 0)"
SHIPPING_RATED = "fast != 0"
VALID_RATING = f"({VISIBLE} AND {SHIPPING_RATED})"

# Labels for the shop segment codes: unset, clothing, shoes, bags, accessories, home, beauty,
# general. These are followed by the labels for unknown codes and for the whole site.
SEGMENT_LABELS = {
    0: "未设定",
    1: "衣服",
    2: "鞋子",
    3: "包包",
    4: "配饰",
    5: "家居",
    6: "美妆",
    7: "综合",
}
UNKNOWN_SEGMENT = "未知"
WHOLE_SITE = "全站"


def positive_or_null(score: str) -> str:
    """Return the score if it is positive, or null if it is unrated."""
    return value_if(f"{score} > 0", score)


def score_aggregates() -> dict[str, str]:
    """Build aggregates for the review count and for each score's star total and rating count."""
    aggregates = {"reviews": "count(*)"}
    for score in SCORES:
        aggregates[f"{score}_stars"] = f"sum({positive_or_null(score)})"
        aggregates[f"{score}_given"] = f"count({positive_or_null(score)})"
    return aggregates


def overall_rating(
    fast: str = "fast",
    accord: str = "accord",
    quality: str = "quality",
    attitude: str = "attitude",
) -> str:
    """Average the four mean scores, or the other three for segments that have no `accord`."""
    return (
        f"CASE WHEN {accord} IS NULL THEN ({fast} + {quality} + {attitude}) / 3 "
        f"ELSE ({fast} + {accord} + {quality} + {attitude}) / 4 END"
    )


def segment_label(code: str) -> str:
    """Map a shop segment code to its display name."""
    map_entries = ", ".join(
        f"{key}L, {literal(label)}" for key, label in SEGMENT_LABELS.items()
    )
    return f"coalesce(try_element_at(map({map_entries}), {code}), {literal(UNKNOWN_SEGMENT)})"
