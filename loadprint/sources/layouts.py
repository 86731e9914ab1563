"""The seven source layouts and the logic that decodes each into readings."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from loadprint.functions import parsing
from loadprint.functions.calendar import slots_per_day
from loadprint.functions.columns import derive, derive_once, to_aliased_columns

READING_COLUMNS = ("seq", "unique_id", "ts", "y")

# Reasons for rejecting a source row. The first two are expected; the rest send the row to quarantine.
HEADER = "header"
SURPLUS_SLOT = "surplus slot"
UNUSABLE_HEADER = "header lacks a column"
WRONG_FIELD_COUNT = "wrong field count"
UNREADABLE_ID = "unreadable id"
UNREADABLE_TIME = "unreadable time"
QUARANTINE_REASONS = (
    UNUSABLE_HEADER,
    WRONG_FIELD_COUNT,
    UNREADABLE_ID,
    UNREADABLE_TIME,
)

_HAS_ID_AND_TIMESTAMP = "unique_id IS NOT NULL AND ts IS NOT NULL"


class LayoutError(ValueError):
    """Raised when a column required by the layout is missing or has an unsupported type."""


@dataclass(frozen=True)
class Field:
    """A source column, defined by its accepted names and a reader for each supported data type."""

    names: tuple[str, ...]
    readers: Mapping[type[DataType], Callable[[Column], Column]]

    def find(self, df: DataFrame) -> StructField:
        """Return the schema field matching one of the accepted names, ignoring case."""
        fields_by_name = {field.name.lower(): field for field in df.schema}
        for name in self.names:
            if name.lower() in fields_by_name:
                return fields_by_name[name.lower()]
        raise LayoutError(
            f"Expected a column named {' or '.join(map(repr, self.names))}, found {df.columns}"
        )

    def raw(self, df: DataFrame) -> Column:
        """Return the source column without conversion."""
        return col(f"`{self.find(df).name}`")

    def read(self, df: DataFrame) -> Column:
        """Convert the column using the reader for its data type."""
        field = self.find(df)
        for data_type, reader in self.readers.items():
            if isinstance(field.dataType, data_type):
                return reader(self.raw(df))
        expected = " or ".join(data_type.typeName() for data_type in self.readers)
        raise LayoutError(
            f"Column {field.name!r} is {field.dataType.simpleString()}, expected {expected}"
        )


def _identity(column: Column) -> Column:
    return column


def _as_bigint(column: Column) -> Column:
    return column.cast("bigint")


def _as_utc(timestamp: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(timestamp)


TEXT_READERS = {StringType: _identity}
INTEGER_READERS = {IntegralType: _as_bigint}
NUMBER_READERS = {NumericType: parsing.finite, StringType: parsing.parse_decimal}
TIME_READERS = {
    TimestampNTZType: _identity,
    TimestampType: _as_utc,
    IntegralType: parsing.epoch_to_timestamp,
    StringType: parsing.parse_timestamp,
}
NUMERIC_ID_READERS = {**INTEGER_READERS, StringType: parsing.parse_digits}
TIME_CODE_READERS = {
    **INTEGER_READERS,
    StringType: partial(parsing.parse_digits, max_digits=parsing.TIME_CODE_DIGITS),
}

_SEQ_FIELD = Field(("seq",), INTEGER_READERS)
_RAW_LINE_FIELD = Field(("raw_line",), TEXT_READERS)


@dataclass(frozen=True)
class Layout:
    """A dataset's source layout: table name, slot length, and the meter, time and value fields.

    ``schema`` is the table's default schema, which streaming reads must declare up front. ``files`` and
    ``season`` are set by :meth:`adapted`.
    """

    name: str
    table: str
    step_minutes: int
    schema: str
    meter: Field
    time: Field
    value: Field
    _: KW_ONLY
    files: str | None = None
    season: int | None = None

    def __post_init__(self) -> None:
        slots_per_day(self.step_minutes)

    @property
    def period(self) -> int:
        """The seasonal period, in observations. Defaults to one day."""
        return slots_per_day(self.step_minutes) if self.season is None else self.season

    def adapted(
        self,
        files: str | None = None,
        step_minutes: int | None = None,
        period: int | None = None,
    ) -> Self:
        """Return a copy that overrides ``files`` (a path or glob pattern), the slot length or the seasonal period."""
        overrides = {"files": files, "step_minutes": step_minutes, "season": period}
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def needs_parsing(self, df: DataFrame) -> bool:
        """Return whether times or values need parsing, which can fail and should be evaluated only once."""
        time_type, value_type = (
            field.find(df).dataType for field in (self.time, self.value)
        )
        return isinstance(time_type, StringType | IntegralType) or isinstance(
            value_type, StringType
        )

    def decode(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Validate a raw batch or streaming DataFrame against the layout and decode every row.

        The result has the reading columns, ``problem`` (null for valid rows), ``unreadable_value``,
        ``file_name`` and the ``source`` text for tracing rejected rows, and any ``extra_columns``.
        """
        df = self._as_columns(df)
        parsed = (derive_once if self.needs_parsing(df) else derive)(
            df,
            _id=self.meter.read(df),
            _time=self.time.read(df),
            _y=self.value.read(df),
        )
        rejection_reason = coalesce(
            self._known_problem(),
            expr(
                f"CASE WHEN _id IS NULL THEN '{UNREADABLE_ID}' WHEN _time IS NULL THEN '{UNREADABLE_TIME}' END"
            ),
        )
        is_string = isinstance(self.value.find(df).dataType, StringType)
        has_value_text = (
            coalesce(trim(self.value.raw(df)) != "", lit(False))
            if is_string
            else lit(False)
        )
        return parsed.select(
            *to_aliased_columns(
                seq=_SEQ_FIELD.read(df),
                unique_id="_id",
                ts=self._timestamp(col("_time")),
                y="_y",
                problem=rejection_reason,
                unreadable_value=col("_y").isNull() & has_value_text,
                file_name="file_name" if "file_name" in df.columns else "string(NULL)",
                source=when(rejection_reason.isNotNull(), self._source(df)),
            ),
            *extra_columns,
        )

    def readings(self, df: DataFrame) -> DataFrame:
        """Decode a raw DataFrame and return its valid rows as readings."""
        return filter_valid_rows(self.decode(df)).select(*READING_COLUMNS)

    def _as_columns(self, df: DataFrame) -> DataFrame:
        return df

    def _timestamp(self, time: Column) -> Column:
        return time

    def _known_problem(self) -> Column:
        return lit(None)

    def _source(self, df: DataFrame) -> Column:
        return to_json(
            struct(*(field.raw(df) for field in (self.meter, self.time, self.value)))
        )


@dataclass(frozen=True)
class CodedLayout(Layout):
    """A layout whose time field is a day-and-slot code."""

    origin: str = parsing.TIME_CODE_ORIGIN

    def _timestamp(self, time: Column) -> Column:
        decoded = parsing.decode_time_code(time, self.step_minutes, self.origin)
        return when(~parsing.is_overflow_slot(time, self.step_minutes), decoded)

    def _known_problem(self) -> Column:
        is_overflow = parsing.is_overflow_slot(col("_time"), self.step_minutes)
        return when(col("_id").isNotNull() & is_overflow, SURPLUS_SLOT)


@dataclass(frozen=True)
class DelimitedLayout(Layout):
    """A layout for unquoted delimited text, with one line per row in ``raw_line`` and a header line per file.

    If the input has a ``header`` column, as produced by :meth:`read_header`, it is used to parse the lines.
    Otherwise the layout's default ``header`` is assumed.
    """

    header: tuple[str, ...]
    separator: str = ";"

    @property
    def needed_columns(self) -> list[str]:
        """The names of the meter, time and value columns."""
        return [field.names[0] for field in (self.meter, self.time, self.value)]

    def read_header(self, line: Column) -> Column:
        """Parse a header into its field count (``width``) and 1-based required column positions (``places``, 0 if missing)."""
        names = self._split(regexp_replace(line, "^\N{BYTE ORDER MARK}", ""))
        positions = array(
            *(array_position(names, name).cast("int") for name in self.needed_columns)
        )
        return struct(size(names).alias("width"), positions.alias("places"))

    def needs_parsing(self, df: DataFrame) -> bool:
        return True

    def _split(self, line: Column) -> Column:
        # An escaped single character uses Java's split fast path, which avoids compiling a regex.
        return split(line, f"\\{self.separator}")

    def _as_columns(self, df: DataFrame) -> DataFrame:
        default_header = lit(self.separator.join(self.header))
        header = (
            col("header")
            if "header" in df.columns
            else self.read_header(default_header)
        )
        with_fields = derive_once(df, _fields=self._split(_RAW_LINE_FIELD.read(df)))
        with_header_info = derive(
            with_fields,
            _places=header["places"],
            _complete=size("_fields") == header["width"],
        )
        is_valid_sql = "_complete AND array_min(_places) > 0"
        field_exprs = {
            name: f"if({is_valid_sql}, _fields[_places[{i}] - 1], NULL)"
            for i, name in enumerate(self.needed_columns)
        }
        return derive(with_header_info, **field_exprs)

    def _known_problem(self) -> Column:
        meter_column = self.needed_columns[0]
        is_header = col("_id").isNull() & (
            btrim(meter_column, lit("\N{BYTE ORDER MARK} ")) == meter_column
        )
        return (
            when(array_min("_places") == 0, UNUSABLE_HEADER)
            .when(~col("_complete").eqNullSafe(True), WRONG_FIELD_COUNT)
            .when(is_header, HEADER)
        )

    def _source(self, df: DataFrame) -> Column:
        return _RAW_LINE_FIELD.raw(df)


HOME = Layout(
    "home",
    "home_readings",
    step_minutes=30,
    schema="seq bigint, unique_id string, ts timestamp_ntz, y double",
    meter=Field(("unique_id",), TEXT_READERS | INTEGER_READERS),
    time=Field(("ts", "timestamp"), TIME_READERS),
    value=Field(("y",), NUMBER_READERS),
)
TARIFF = Layout(
    "tariff",
    "tariff_readings",
    step_minutes=30,
    schema="seq bigint, lclid string, stdortou string, date_time timestamp_ntz, kwh_hh double",
    meter=Field(("lclid",), TEXT_READERS),
    time=Field(("date_time", "DateTime"), TIME_READERS),
    value=Field(("kwh_hh", "KWH/hh (per half hour) "), NUMBER_READERS),
)
CODED = CodedLayout(
    "coded",
    "coded_readings",
    step_minutes=30,
    schema="seq bigint, file_name string, unique_id string, time_code string, y string",
    meter=Field(("unique_id",), NUMERIC_ID_READERS),
    time=Field(("time_code",), TIME_CODE_READERS),
    value=Field(("y",), NUMBER_READERS),
)
BUILDING = Layout(
    "building",
    "building_readings",
    step_minutes=60,
    schema="seq bigint, unique_id string, ds timestamp_ntz, y double",
    meter=Field(("unique_id",), TEXT_READERS | INTEGER_READERS),
    time=Field(("ds",), TIME_READERS),
    value=Field(("y",), NUMBER_READERS),
)
PLANT = Layout(
    "plant",
    "plant_readings",
    step_minutes=60,
    schema="seq bigint, unique_id string, epoch_s bigint, y string",
    meter=Field(("unique_id",), NUMERIC_ID_READERS),
    time=Field(("epoch_s", "timestamp"), TIME_READERS),
    value=Field(("y",), NUMBER_READERS),
)
QUARTER = Layout(
    "quarter",
    "quarter_readings",
    step_minutes=15,
    schema="seq bigint, unique_id bigint, ts timestamp_ntz, y double",
    meter=Field(("unique_id",), NUMERIC_ID_READERS),
    time=Field(("ts", "timestamp"), TIME_READERS),
    value=Field(("y",), NUMBER_READERS),
)
EXPORT = DelimitedLayout(
    "export",
    "export_lines",
    step_minutes=15,
    schema="seq bigint, file_name string, raw_line string",
    meter=Field(("EAN_ID",), NUMERIC_ID_READERS),
    time=Field(("Datum_Startuur",), {StringType: parsing.parse_suffixed_timestamp}),
    value=Field(("Volume_Afname_kWh",), NUMBER_READERS),
    # The columns of the grid operator's export files, in file order.
    header=(
        "EAN_ID",
        "Datum",
        "Datum_Startuur",
        "Volume_Afname_kWh",
        "Volume_Injectie_kWh",
        "Warmtepomp_Indicator",
        "Elektrisch_Voertuig_Indicator",
        "PV-Installatie_Indicator",
        "Contract_Categorie",
        "Class_Name",
    ),
)
# Generic layout for user-supplied files, accepting the common aliases of each column.
ANY_SOURCE = Layout(
    "source",
    "readings",
    step_minutes=60,
    schema=HOME.schema,
    meter=Field(("unique_id", "LCLid"), TEXT_READERS | INTEGER_READERS),
    time=Field(("timestamp", "ts", "ds", "DateTime", "date_time"), TIME_READERS),
    value=Field(("y", "kwh_hh", "KWH/hh (per half hour) "), NUMBER_READERS),
)
LAYOUTS = {
    layout.name: layout
    for layout in (HOME, TARIFF, CODED, BUILDING, PLANT, QUARTER, EXPORT)
}

# Default datasets for each job.
DAILY_DATASETS = ("home", "tariff", "coded", "building", "plant", "quarter")
SERIES_DATASETS = ("home", "tariff", "building", "plant", "export")


def layout_named(name: str) -> Layout:
    """Look up a layout by dataset name, ignoring case."""
    if name.lower() not in LAYOUTS:
        raise ValueError(f"Unknown dataset {name!r}; choose from {', '.join(LAYOUTS)}")
    return LAYOUTS[name.lower()]


def resolve_layouts(datasets: Sequence[str | Layout]) -> list[Layout]:
    """Resolve one or more datasets to layouts, deduplicated by name. Each may be a name or an adapted layout."""
    if isinstance(datasets, str) or not datasets:
        raise ValueError(f"Expected a list of dataset names, not {datasets!r}")
    layouts = (
        layout_named(dataset) if isinstance(dataset, str) else dataset
        for dataset in datasets
    )
    return list({layout.name: layout for layout in layouts}.values())


def filter_valid_rows(decoded: DataFrame) -> DataFrame:
    """Keep decoded rows with a meter id and a timestamp. For typed layouts, the filter is pushed down to the scan."""
    return decoded.filter(_HAS_ID_AND_TIMESTAMP)


def filter_quarantined_rows(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows to quarantine for review, with their file name, ``reason`` and source text."""
    has_quarantine_reason = col("problem").isin(*QUARANTINE_REASONS)
    return decoded.filter(
        ~expr(_HAS_ID_AND_TIMESTAMP) & has_quarantine_reason
    ).selectExpr("seq", "file_name", "problem AS reason", "source")
