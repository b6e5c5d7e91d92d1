"""Panel specification and the statement data set preset.

A :class:`PanelSpec` names the entity, time and tie-break columns of a panel;
every operator takes one, so the same code runs on any
``(entity, time, measures...)`` table.  The constants below describe the
credit-statement panel the library was first built for: column roles, measure
families and the noise codes hidden in blurred measures.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hidden columns that carry a row's position in its source file; together with
# the time column they give a total order on one entity's rows.
FILE_COL = "_file"
ROW_COL = "_row"


@dataclass(frozen=True)
class PanelSpec:
    """Which columns identify an entity, order its rows and play which role."""

    entity: str = "customer_ID"
    time: str = "S_2"
    tiebreak: tuple[str, ...] = (FILE_COL, ROW_COL)
    categorical: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()

    def order_key(self) -> Column:
        """A struct that sorts an entity's rows from first to latest."""
        return F.struct(F.col(self.time), *[F.col(c) for c in self.tiebreak])

    def hidden(self) -> tuple[str, ...]:
        return tuple(self.tiebreak)

    def with_categorical(self, cols) -> "PanelSpec":
        return PanelSpec(self.entity, self.time, self.tiebreak, tuple(cols), self.drop)


# --- statement panel preset -------------------------------------------------

KEY = "customer_ID"
DATE = "S_2"
TEXT_CODES = ("D_63", "D_64")

# The measures of a statement export, in file order, by family.
MEASURES = (
    "B_1 B_2 B_3 B_4 B_5 B_7 B_9 B_16 B_20 B_22 B_30 B_33 B_37 B_38 B_40 "
    "D_39 D_41 D_42 D_43 D_44 D_45 D_46 D_47 D_48 D_49 D_50 D_58 D_59 D_66 D_68 "
    "D_70 D_71 D_114 D_116 D_117 D_120 D_124 D_126 "
    "P_2 P_3 P_4 "
    "R_1 R_2 R_3 R_4 R_5 R_26 R_27 "
    "S_3 S_5 S_6 S_7 S_11 S_15 S_18 S_20 S_22 S_23"
).split()

# Categorical statement columns.
CATEGORICAL = (
    "B_30", "B_38", "D_114", "D_116", "D_117", "D_120", "D_126",
    "D_63", "D_64", "D_66", "D_68",
)

FAMILIES = ("B", "D", "P", "R", "S")

STATEMENT_SPEC = PanelSpec(entity=KEY, time=DATE, categorical=CATEGORICAL)


def family_of(column: str) -> str | None:
    """The measure family: the letter before the first underscore."""
    head, sep, _ = column.partition("_")
    return head if sep else None


def continuous_measures(columns=MEASURES, categorical=CATEGORICAL) -> list[str]:
    cat = set(categorical)
    return [c for c in columns if c not in cat]


def categorical_columns(columns, categorical=CATEGORICAL) -> list[str]:
    """Categorical columns present in ``columns``, in the preset's order."""
    present = set(columns)
    return [c for c in categorical if c in present]


CONTINUOUS = continuous_measures()

# Noise codes of blurred measures: the stored
# value is (code - k) / d plus a small noise, so code = floor((x + k/d) * d).
# Entries are column: (d, k); k is 0 unless given.  Family P is not blurred.
NOISE_CODES: dict[str, tuple[int, int]] = {
    # family B
    "B_30": (1, 0), "B_31": (1, 0), "B_32": (1, 0), "B_33": (1, 0),
    "B_38": (1, 0), "B_41": (1, 0), "B_22": (2, 0), "B_16": (12, 0),
    "B_20": (17, 0), "B_4": (78, 0),
    # family D
    "D_66": (1, 0), "D_68": (1, 0), "D_81": (1, 0), "D_83": (1, 0),
    "D_86": (1, 0), "D_87": (1, 0), "D_92": (1, 0), "D_93": (1, 0),
    "D_94": (1, 0), "D_96": (1, 0), "D_103": (1, 0), "D_108": (1, 0),
    "D_109": (1, 0), "D_114": (1, 0), "D_116": (1, 0), "D_120": (1, 0),
    "D_123": (1, 0), "D_125": (1, 0), "D_127": (1, 0), "D_129": (1, 0),
    "D_135": (1, 0), "D_137": (1, 0), "D_139": (1, 0), "D_140": (1, 0),
    "D_143": (1, 0), "D_117": (1, 1), "D_126": (1, 1),
    "D_78": (2, 0), "D_79": (2, 0), "D_82": (2, 0), "D_84": (2, 0),
    "D_91": (2, 0), "D_111": (2, 0), "D_138": (2, 0),
    "D_51": (3, 0), "D_72": (3, 0), "D_107": (3, 0),
    "D_70": (4, 0), "D_136": (4, 0),
    "D_80": (5, 0), "D_113": (5, 0),
    "D_122": (7, 0), "D_44": (8, 0), "D_89": (9, 0), "D_145": (11, 0),
    "D_74": (14, 0), "D_75": (15, 0), "D_124": (22, 1), "D_106": (23, 0),
    "D_39": (34, 0), "D_65": (38, 0), "D_59": (48, 5), "D_49": (71, 0),
    # family R
    "R_2": (1, 0), "R_4": (1, 0), "R_8": (1, 0), "R_10": (1, 0),
    "R_15": (1, 0), "R_19": (1, 0), "R_20": (1, 0), "R_21": (1, 0),
    "R_22": (1, 0), "R_23": (1, 0), "R_24": (1, 0), "R_25": (1, 0),
    "R_28": (1, 0), "R_5": (2, 0), "R_11": (2, 0), "R_16": (2, 0),
    "R_9": (6, 0), "R_3": (10, 0), "R_26": (28, 0), "R_13": (31, 0),
    "R_18": (31, 0), "R_17": (35, 0),
    # family S
    "S_6": (1, 0), "S_18": (1, 0), "S_20": (1, 0), "S_15": (10, 3),
    "S_11": (25, 5),
}

# Fixed integer codes of the two text columns.  D_64 maps a missing value too.
D63_CODES = {"CR": 1, "XZ": 2, "XM": 3, "CO": 4, "CL": 5, "XL": 6}
D64_CODES = {"O": 2, "-1": 3, "R": 4, "U": 5}
D64_MISSING_CODE = 1


@dataclass(frozen=True)
class StatementTables:
    """File locations of the statement data set inside one data folder."""

    data_dir: str
    names: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{self.names.get(table, table)}.parquet"
