"""Column names used in the raw source files."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceColumnMapping:
    """Maps each table column to its CSV header or shapefile field name in the source files."""

    road_id: str = "OBJECTID"
    road_name: str = "PathName"
    road_class: str = "rdClass"
    region_id: str = "县"
    cong: str = "cong"
    small: str = "小型汽车号牌"
    large: str = "大型汽车号牌"
    small_g: str = "sp1"
    large_g: str = "sp2"
    total_g: str = "sp_total"
