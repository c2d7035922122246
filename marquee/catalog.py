"""The film catalogue: declared table specifications and table access.

Every job in this package that knows about films reads its table layout from
here.  A :class:`TableSpec` holds the declared column types, the text length
limits, the required (NOT NULL) columns, the key, uniqueness and reference
constraints, and whether the table has a serial id.  Loading, validation,
export and profiling are all driven by these specifications, so the schema is
declared once and never inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    lengths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    primary_key_name: str | None = None
    unique: tuple[tuple[str, tuple[str, ...]], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    serial: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


B, I, S, D = T.LongType(), T.IntegerType(), T.ShortType(), T.DateType()
STR, BOOL, DBL = T.StringType(), T.BooleanType(), T.DoubleType()

PERSON = TableSpec(
    "person",
    _struct(("id", B), ("name", STR), ("birthdate", D), ("birth_year", S), ("death_year", S)),
    lengths={"name": 150},
    required=("id", "name"),
    primary_key=("id",),
    primary_key_name="pk_person",
    serial="id",
)
MEDIA = TableSpec(
    "media",
    _struct(
        ("id", B), ("title", STR), ("original_title", STR), ("media_type", STR),
        ("release_year", S), ("end_year", S), ("duration_mn", I),
    ),
    lengths={"title": 500, "original_title": 500, "media_type": 15},
    required=("id",),
    primary_key=("id",),
    primary_key_name="pk_media",
    serial="id",
)
HAVE_GENRE = TableSpec(
    "have_genre",
    _struct(("media_id", B), ("genre", STR)),
    lengths={"genre": 20},
    required=("media_id", "genre"),
    foreign_keys=(ForeignKey("fk_have_genre", ("media_id",), "media", ("id",)),),
)
PROFESSION = TableSpec(
    "profession",
    _struct(("id", B), ("name", STR)),
    lengths={"name": 150},
    required=("id", "name"),
    primary_key=("id",),
    primary_key_name="pk_profession",
    unique=(("unique_profession", ("name",)),),
    serial="id",
)
HAVE_PROFESSION = TableSpec(
    "have_profession",
    _struct(("person_id", B), ("prof_id", B)),
    required=("person_id", "prof_id"),
    primary_key=("person_id", "prof_id"),
    primary_key_name="pk_have_profession",
    foreign_keys=(
        ForeignKey("fk_have_prof_person", ("person_id",), "person", ("id",)),
        ForeignKey("fk_have_prof_prof", ("prof_id",), "profession", ("id",)),
    ),
)
KNOWN_FOR = TableSpec(
    "known_for",
    _struct(("person_id", B), ("media_id", B)),
    required=("person_id", "media_id"),
    primary_key=("person_id", "media_id"),
    primary_key_name="pk_known_for",
    foreign_keys=(
        ForeignKey("fk_known_for_person", ("person_id",), "person", ("id",)),
        ForeignKey("fk_known_for_media", ("media_id",), "media", ("id",)),
    ),
)
DIRECTED = TableSpec(
    "directed",
    _struct(("media_id", B), ("director_id", B)),
    required=("media_id", "director_id"),
    primary_key=("media_id", "director_id"),
    primary_key_name="pk_direct",
    foreign_keys=(
        ForeignKey("fk_direct_director", ("director_id",), "person", ("id",)),
        ForeignKey("fk_direct_media", ("media_id",), "media", ("id",)),
    ),
)
PLAY = TableSpec(
    "play",
    _struct(("media_id", B), ("actor_id", B), ("ordering", I), ("character", STR)),
    lengths={"character": 500},
    required=("media_id", "actor_id"),
    foreign_keys=(
        ForeignKey("fk_play_media", ("media_id",), "media", ("id",)),
        ForeignKey("fk_play_actor", ("actor_id",), "person", ("id",)),
    ),
)
HAVE_EPISODE = TableSpec(
    "have_episode",
    _struct(("series_id", B), ("episode_id", B), ("season_number", I), ("episode_number", I)),
    required=("series_id", "episode_id"),
    foreign_keys=(
        ForeignKey("fk_have_ep_series", ("series_id",), "media", ("id",)),
        ForeignKey("fk_have_ep_ep", ("episode_id",), "media", ("id",)),
    ),
)
AKA = TableSpec(
    "aka",
    _struct(
        ("id", B), ("media_id", B), ("ordering", I), ("title", STR), ("region", STR),
        ("language", STR), ("aka_types", STR), ("aka_attributes", STR), ("is_original", BOOL),
    ),
    lengths={
        "title": 900, "region": 4, "language": 4, "aka_types": 100, "aka_attributes": 100,
    },
    required=("id", "media_id", "title"),
    primary_key=("id",),
    primary_key_name="pk_aka",
    foreign_keys=(ForeignKey("fk_aka_media", ("media_id",), "media", ("id",)),),
    serial="id",
)
STATEMENT_LOG = TableSpec(
    "statement_log",
    _struct(
        ("log_id", B), ("logged_at", T.TimestampNTZType()), ("userid", B), ("command", STR),
        ("target_table", STR), ("query", STR), ("duration_ms", DBL), ("rows_affected", B),
    ),
    required=("log_id", "logged_at", "userid", "command", "query"),
)
DB_USERS = TableSpec(
    "db_users",
    _struct(("usesysid", B), ("usename", STR)),
    required=("usesysid", "usename"),
    primary_key=("usesysid",),
)

#: The ten tables of the film catalogue, in load order.
CATALOGUE: tuple[TableSpec, ...] = (
    PERSON, MEDIA, HAVE_GENRE, PROFESSION, HAVE_PROFESSION, KNOWN_FOR, DIRECTED, PLAY,
    HAVE_EPISODE, AKA,
)
#: The catalogue plus the statement log and the user list of the serving database.
ALL_TABLES: tuple[TableSpec, ...] = CATALOGUE + (STATEMENT_LOG, DB_USERS)
SPECS: dict[str, TableSpec] = {s.name: s for s in ALL_TABLES}
CATALOGUE_NAMES: tuple[str, ...] = tuple(s.name for s in CATALOGUE)
ALL_NAMES: tuple[str, ...] = tuple(s.name for s in ALL_TABLES)

MEDIA_TYPES = (
    "movie", "short", "tvEpisode", "tvMiniSeries", "tvMovie", "tvPilot", "tvSeries",
    "tvShort", "tvSpecial", "video", "videoGame",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Where the rows of one table of a folder lie.

    The folder holds ``<name>.parquet`` per table, tables published one by one
    (``<name>/_log``), or tables published together (``_log``).
    """
    from marquee.operators.publish import current_entry, entry_paths, path_exists

    path, published = table_path(folder, name), f"{folder.rstrip('/')}/{name}"
    if path_exists(spark, path):
        return [path]
    if path_exists(spark, f"{published}/_log"):
        return entry_paths(published, current_entry(spark, published))
    together = current_entry(spark, folder) or {}
    return together.get("tables", {}).get(name, [path])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of one table of a folder."""
    return spark.read.parquet(*table_files(spark, folder, name))


class Catalogue:
    """Lazy access to the tables of one folder, by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def tables(self, names=ALL_NAMES) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}
