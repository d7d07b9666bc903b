"""Market constants shared by the built-in jobs."""

from datetime import date

# Competing insurers. Their order breaks ties between equal prices.
INSURERS = ("arvix", "brelo", "cendra", "dovik", "elmur", "faxel")

# Coverage packages: liability only, and liability plus own damage.
PACKAGES = ("basic", "full")

# Valuation date. Ages are computed as of this date rather than today, so that results are reproducible.
AS_OF = date(2025, 7, 1)

# Offers whose crawl date sorts before this string belong to the training period; the rest are treated as new.
TRAINING_END = "2025.05"

# Euros per unit of the casco market's currency.
EUR_RATE = 0.0026

# Prices that differ by less than this are considered equal.
PRICE_TOLERANCE = 1e-6


def price_columns(package: str | None = None) -> dict[str, str]:
    """Map each insurer to its price column: per ``package`` for site offers, or the only one for casco quotes."""
    suffix = f"{package}_price" if package else "price"
    return {insurer: f"{insurer}_{suffix}" for insurer in INSURERS}
