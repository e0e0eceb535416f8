"""Process keys, status normalisation, clock-of-day arithmetic and elapsed times.

A process is identified by (process, module, sequence), but the control tables are
hand-maintained: text may carry CHAR-style padding and status values are typed by hand.
These helpers name the variants explicitly so every job states which one it uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

FINISHED_STATUSES = ("SUCCESS", "FAILED", "ABORTED")
FAILED_STATUSES = ("FAILED", "ABORTED")
KNOWN_STATUSES = ("SUCCESS", "FAILED", "ABORTED", "RUNNING")


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Parts joined with ``sep``; a NULL part counts as empty text, untrimmed, case kept."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def process_key(prefix: str = "") -> Column:
    """``process_module_sequence`` exactly as stored."""
    return composite_key(f"{prefix}process", f"{prefix}module", f"{prefix}sequence")


def trimmed_key_columns(process: str = "process", module: str = "module", sequence: str = "sequence") -> list[Column]:
    """(trimmed process, trimmed module, sequence) named ``process, module, sequence``."""
    return [F.trim(F.col(process)).alias("process"), F.trim(F.col(module)).alias("module"),
            F.col(sequence).alias("sequence")]


def normalised_status(status: Column | str = "status") -> Column:
    """Status trimmed of spaces and upper-cased; NULL stays NULL."""
    col = F.col(status) if isinstance(status, str) else status
    return F.upper(F.trim(col))


def simple_upper(text: Column) -> Column:
    """Upper case one letter for one: letters whose upper case is several letters stay."""
    def upper(char: Column) -> Column:
        return F.when(F.length(F.upper(char)) == 1, F.upper(char)).otherwise(char)

    letters = F.array_join(F.transform(F.split(text, ""), upper), "")
    return F.when(text.rlike(r"[^\x00-\x7F]"), letters).otherwise(F.upper(text))


def clock_micros(ts: Column | str) -> Column:
    """Microseconds of the clock of day, counting hour 0 as 24 (range [3600 s, 90000 s))."""
    col = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(col).cast("bigint")
    hour = F.when(hour == 0, F.lit(24).cast("bigint")).otherwise(hour)
    second_micros = (F.extract(F.lit("SECOND"), col) * MICROS_PER_SECOND).cast("bigint")
    return hour * 3_600_000_000 + F.minute(col).cast("bigint") * 60_000_000 + second_micros


def mean_micros(micros: Column) -> Column:
    """Aggregate: mean in whole microseconds rounded down, summed as decimal so a hot key
    with billions of rows cannot overflow."""
    total, n = F.sum(micros.cast("decimal(38,0)")), F.count(micros)
    # Without its remainder the total divides exactly; a decimal quotient would round first.
    return ((total - F.pmod(total, n)) / F.when(n > 0, n)).cast("bigint")


def format_clock(micros: Column) -> Column:
    """``HH:MM:SS.ffffff`` of an amount of microseconds taken in absolute value modulo 24 hours;
    NULL stays NULL."""
    m = F.abs(micros) % F.lit(MICROS_PER_DAY)
    hours = F.floor(m / F.lit(3_600_000_000))
    minutes = F.floor(m / F.lit(60_000_000)) % 60
    seconds = F.floor(m / F.lit(MICROS_PER_SECOND)) % 60
    fraction = m % F.lit(MICROS_PER_SECOND)
    text = F.format_string("%02d:%02d:%02d.%06d", hours.cast("int"), minutes.cast("int"),
                           seconds.cast("int"), fraction.cast("int"))
    return F.when(micros.isNotNull(), text)


def elapsed_seconds(start: Column | str = "started_at", end: Column | str = "ended_at") -> Column:
    """``end - start`` in seconds with the microsecond fraction (negative under clock skew).

    Wall-clock difference of two zone-less timestamps: no session time zone, and so no
    daylight-saving shift, takes part.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e - s).cast("interval second").cast("decimal(18,6)").cast("double")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds, free of the session's time zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return ((e - s).cast("interval second").cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def whole_second(ts: Column | str) -> Column:
    """A zone-less timestamp without its fraction of the second."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), col) % 1)


def whole_hour(ts: Column | str) -> Column:
    """The hour in which a zone-less timestamp lies."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col - F.make_dt_interval(mins=F.minute(col), secs=F.extract(F.lit("SECOND"), col))


def utc_instant(ts: Column | str) -> Column:
    """The instant at which a clock in UTC shows this zone-less timestamp."""
    return F.timestamp_micros(elapsed_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts))


def utc_clock(instant: Column) -> Column:
    """What a clock in UTC shows at an instant, to the second."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(instant))


def yes_no(condition: Column) -> Column:
    """'SI' when the condition holds, 'NO' otherwise (NULL included)."""
    return F.when(condition, "SI").otherwise("NO")
