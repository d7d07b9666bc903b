"""Column functions for comparing the prices of a quote. A null price means no offer.

All functions operate row-wise, so ranking a book of quotes needs no explode or shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get, lit, sort_array, struct, when

from quotemarket.functions.columns import ColumnLike, column, quoted, to_sql_double
from quotemarket.functions.numbers import nan_to_null
from quotemarket.market import PRICE_TOLERANCE


def rank1_price(price_cols: Sequence[str]) -> Column:
    """Return the lowest price, or null if there are no offers."""
    return expr(f"least(double(null), {', '.join(map(quoted, price_cols))})")


def offer_count(price_cols: Sequence[str]) -> Column:
    """Count the non-null prices."""
    return expr(
        " + ".join(f"int({quoted(price_col)} is not null)" for price_col in price_cols)
    )


def _rank_sql(price_cols: Sequence[str], index: int) -> str:
    price_sql = quoted(price_cols[index])
    rank_terms = [
        f"if({quoted(competitor_col)} {'<=' if position < index else '<'} {price_sql}, 1, 0)"
        for position, competitor_col in enumerate(price_cols)
        if position != index
    ]
    return f"if({price_sql} is null, null, {' + '.join(['1', *rank_terms])})"


def price_rank(price_cols: Sequence[str], index: int) -> Column:
    """Rank ``price_cols[index]``, with 1 as the cheapest. Ties go to the earlier column; null prices rank as null."""
    return expr(_rank_sql(price_cols, index))


def entrant_rank(price_col: str, competitor_cols: Sequence[str]) -> Column:
    """Return the rank a new entrant's price would have among competitor prices. Ties go to the entrant."""
    price_sql = quoted(price_col)
    tolerance_sql = to_sql_double(PRICE_TOLERANCE)
    num_cheaper_sql = " + ".join(
        f"if({quoted(name)} < {price_sql} - {tolerance_sql}, 1, 0)"
        for name in competitor_cols
    )
    return expr(f"if({price_sql} is null, null, 1 + {num_cheaper_sql})")


def sorted_prices(price_cols: Sequence[str]) -> Column:
    """Return the prices as an ascending array for ``kth_price``. Nulls become NaN and sort last."""
    filled_sql = ", ".join(
        f"coalesce({quoted(price_col)}, double('NaN'))" for price_col in price_cols
    )
    return expr(f"sort_array(array({filled_sql}))")


def kth_price(sorted_array: ColumnLike, k: Column | int) -> Column:
    """Return the k-th lowest price in a ``sorted_prices`` array, or null if there are fewer than ``k`` offers."""
    return nan_to_null(get(column(sorted_array), k - 1))


def cheapest_insurers(price_col_by_insurer: Mapping[str, str], k: int) -> Column:
    """Return the names of up to ``k`` insurers with the lowest prices, cheapest first."""
    offers = [
        struct(
            column(price_col).alias("price"),
            lit(order).alias("order"),
            lit(insurer).alias("insurer"),
        )
        for order, (insurer, price_col) in enumerate(price_col_by_insurer.items())
    ]
    valid_offers = F.filter(array(*offers), lambda offer: offer["price"].isNotNull())
    return F.slice(sort_array(valid_offers), 1, k)["insurer"]


def weighted_target_price(
    price_cols: Sequence[str],
    weights: Sequence[float],
    costs: Sequence[float],
    top_k: int,
) -> Column:
    """Return the weighted mean of price times cost over the ``top_k`` lowest prices, or null with fewer offers."""
    amount_terms, weight_terms = [], []
    for index, (price_col, weight, cost) in enumerate(
        zip(price_cols, weights, costs, strict=True)
    ):
        in_top_k = f"{_rank_sql(price_cols, index)} <= {top_k}"
        amount_terms.append(
            f"if({in_top_k}, {quoted(price_col)} * {to_sql_double(weight)} * {to_sql_double(cost)}, 0D)"
        )
        weight_terms.append(f"if({in_top_k}, {to_sql_double(weight)}, 0D)")
    return when(
        offer_count(price_cols) >= top_k,
        expr(f"try_divide({' + '.join(amount_terms)}, {' + '.join(weight_terms)})"),
    )
