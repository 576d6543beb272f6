"""Exact monetary aggregates, and timestamp arithmetic independent of the session time zone."""

from tallyhouse.schema import MONEY, MONEY_TOTAL, TIME

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_money_total(amount: str) -> str:
    """Cast an amount to the wider money type used for sums and differences."""
    return f"CAST({amount} AS {MONEY_TOTAL})"


def money_sum(amount: str, where: str | None = None) -> str:
    """Sum the amounts, optionally filtered by `where`. Returns 0 if there are none."""
    filtered_amount = f"IF({where}, {amount}, NULL)" if where else amount
    return as_money_total(f"coalesce(sum({filtered_amount}), 0)")


def money_mean(amount: str) -> str:
    """Average the non-null amounts, rounding once to cents. Returns 0 if there are none.

    `round(avg(x), 2)` rounds twice and can be off by a cent, so this uses integer division on cents.
    """
    total = f"sum({amount})"
    count = f"nullif(count({amount}), 0)"
    cents = f"(abs({total}) * 200 + {count}) div (2 * {count})"
    return f"CAST(coalesce(IF({total} < 0, -0.01, 0.01) * ({cents}), 0) AS {MONEY})"


def day_of(timestamp: str) -> str:
    """Return the timestamp's calendar date."""
    return f"CAST({timestamp} AS date)"


def month_of(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return f"CAST({end} - {start} AS bigint)"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds from `start` to `end` as a decimal."""
    return f"CAST({end} - {start} AS decimal(20,6))"


def days_between(start: str, end: str) -> str:
    """Return the fractional days from `start` to `end` as a double."""
    return f"(CAST({seconds_between(start, end)} AS double) / 86400)"


def epoch_seconds(timestamp: str) -> str:
    """Return whole seconds since the Unix epoch."""
    return whole_seconds_between(_EPOCH, timestamp)


def epoch_microseconds(timestamp: str) -> str:
    """Return microseconds since the Unix epoch."""
    return f"CAST({seconds_between(_EPOCH, timestamp)} * 1000000 AS bigint)"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})"


def descending_time_key(timestamp: str) -> str:
    """Return a key that, sorted ascending, orders timestamps descending with nulls first."""
    return f"({_EPOCH} - {timestamp})"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    text = f"CAST({timestamp} AS string)"
    return f"concat(split_part({text}, '.', 1), '.', rpad(split_part({text}, '.', 2), 6, '0'))"


def as_text(value: str, sql_type: str) -> str:
    """Convert a stored value to a string losslessly, with two decimals for money and six for timestamps."""
    return format_timestamp(value) if sql_type == TIME else f"CAST({value} AS string)"
