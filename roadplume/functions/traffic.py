"""Road classes, congestion and passenger-car units (PCU)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Road classes from expressway down to township road: layer value, model code, report label.
ROAD_CLASSES = (
    ("rd00", 6, "高速公路"),
    ("rd01", 5, "国道"),
    ("rd02", 4, "都市高速环线"),
    ("rd03", 3, "省道"),
    ("rd04", 2, "县道"),
    ("rd05", 1, "乡镇道路"),
)

PCU_PER_LARGE_VEHICLE = 2


def road_class_code() -> Column:
    """Map ``road_class`` to its model code, or 0 if the class is missing or unknown."""
    cases = " ".join(f"WHEN '{value}' THEN {code}" for value, code, _ in ROAD_CLASSES)
    return F.expr(f"CASE road_class {cases} ELSE 0 END")


def road_class_label() -> Column:
    """Map ``road_class_code`` to its report label, casting unknown codes to string."""
    cases = " ".join(f"WHEN {code} THEN '{label}'" for _, code, label in ROAD_CLASSES)
    return F.expr(f"CASE road_class_code {cases} ELSE string(road_class_code) END")


def is_congested() -> Column:
    """Check whether the congestion index ``cong`` is greater than 1 and not NaN."""
    return F.expr("cong > 1 AND NOT isnan(cong)")


def pcu() -> Column:
    """Compute traffic volume in PCU from the ``small`` and ``large`` vehicle counts."""
    return F.expr(f"small + {PCU_PER_LARGE_VEHICLE} * large")


def target_columns() -> dict[str, Column]:
    """Return the model targets: total PCU and its small-vehicle share (null when PCU is 0)."""
    return {"pcu": pcu(), "small_share": F.try_divide("small", pcu())}


def flows_by_vehicle() -> dict[str, Column]:
    """Convert ``pcu`` and ``small_share`` back to small and large vehicle flows."""
    return {
        "large_share": F.expr("1 - small_share"),
        "small_flow": F.expr("pcu * small_share"),
        "large_flow": F.expr(f"pcu * (1 - small_share) / {PCU_PER_LARGE_VEHICLE}"),
    }
