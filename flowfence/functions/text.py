"""Text formats for timestamps, numbers and time gaps in exported files and alerts."""

# Gap format in result files: days, hours, minutes, seconds and hundredths of a second.
GAP_FORMAT = "0 years 0 mons %d days %d hours %d mins %d.%02d secs"
GAP_PATTERN = (
    "0 years 0 mons ([0-9]{1,5}) days ([0-9]{1,5}) hours ([0-9]{1,5}) mins "
    "([0-9]{1,5})[.]([0-9]{2}) secs"
)
GAP_UNIT_MICROS = (86_400_000_000, 3_600_000_000, 60_000_000, 1_000_000, 10_000)


def format_timestamp_seconds_sql(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return f"substring_index(string({timestamp}), '.', 1)"


def format_timestamp_micros_sql(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return f"{format_timestamp_seconds_sql(timestamp)} || '.' || rpad(split_part(string({timestamp}), '.', 2), 6, '0')"


def format_decimal_sql(number: str) -> str:
    """Format a floating-point number without scientific notation so that it round-trips exactly."""
    text = f"string({number})"
    sign = f"IF({number} < 0, '-', '')"
    digits = f"trim(TRAILING '0' FROM translate(split_part({text}, 'E', 1), '-.', ''))"
    exponent = f"try_cast(split_part({text}, 'E', 2) AS INT)"
    integer_part = f"rpad({digits}, {exponent} + 1, '0')"
    fractional_part = f"coalesce(nullif(substr({digits}, {exponent} + 2), ''), '0')"
    return f"""CASE
        WHEN {exponent} IS NULL THEN {text}
        WHEN {exponent} < 0 THEN {sign} || '0.' || repeat('0', -{exponent} - 1) || {digits}
        ELSE {sign} || {integer_part} || '.' || {fractional_part}
    END"""


def format_gap_sql(micros: str) -> str:
    """Format a gap as ``GAP_FORMAT``, truncated to hundredths of a second; null if negative."""
    day_micros, *smaller_units = GAP_UNIT_MICROS
    components = [f"{micros} div {day_micros}"]
    components += [
        f"{micros} % {larger_unit} div {unit}"
        for larger_unit, unit in zip(GAP_UNIT_MICROS, smaller_units)
    ]
    return f"IF({micros} >= 0, format_string('{GAP_FORMAT}', {', '.join(components)}), NULL)"


def gap_micros_sql(text: str) -> str:
    """Parse a formatted gap into microseconds."""
    return " + ".join(
        f"try_cast(regexp_extract({text}, '{GAP_PATTERN}', {group}) AS BIGINT) * {unit}"
        for group, unit in enumerate(GAP_UNIT_MICROS, start=1)
    )
