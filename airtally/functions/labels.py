"""Labels and simple measures that the reports derive from an airing."""

UNASSIGNED = "Unassigned"
UNLABELLED = "Unlabelled"
IS_HOUSEHOLD = "demo = 'HH'"

DESIGNATION_POSITION = 12


def designation(isci: str) -> str:
    """Extract the creative type character from an ISCI code, or '' if the code is too short."""
    return f"coalesce(substr({isci}, {DESIGNATION_POSITION}, 1), '')"


def owner_label(owner: str) -> str:
    """Return the owner name, or ``Unassigned`` if it is null. Empty strings are preserved."""
    return f"coalesce({owner}, '{UNASSIGNED}')"


def unassigned_flag(owner: str) -> str:
    """Return ``Unassigned`` if the owner is null, otherwise ''."""
    return f"IF({owner} IS NULL, '{UNASSIGNED}', '')"


def grid_label(label: str) -> str:
    """Return a grid column header, defaulting to ``Unlabelled`` if it is null or empty."""
    return f"coalesce(nullif({label}, ''), '{UNLABELLED}')"


def daily_average(weekly_count: str) -> str:
    """Convert a weekly count to a daily average, treating null as 0."""
    return f"(coalesce({weekly_count}, 0D) / 7)"


def format_market_rank(rank: str) -> str:
    """Truncate a market rank to an integer string, or '0' if it is null or overflows a bigint."""
    in_range = f"{rank} >= -pow(2, 63) AND {rank} < pow(2, 63)"
    return f"string(bigint(IF({in_range}, {rank}, 0)))"


def household_total(measure: str) -> str:
    """Sum a measure over a group's household rows, returning 0 if it has none."""
    return f"sum(IF({IS_HOUSEHOLD}, {measure}, 0D))"
