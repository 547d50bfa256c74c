"""Independent SQL formulations of the queries, for checking the Spark plans.

Each ``<query>.sql`` file beside this module states what one query returns, in DuckDB SQL
over the service tables registered as views under their own names. A file may refer to
other queries by name; :func:`sql_for` prepends those as common table expressions, so every
returned statement runs on its own.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Queries each SQL statement builds on, in dependency order.
DEPENDS_ON = {
    "raw_field_values": ["mapping_lookup"],
    "normalized_with_flags": ["raw_field_values"],
    "normalize_rows": ["normalized_with_flags"],
    "normalize_rows_legacy": ["raw_field_values"],
    "partial_metrics": ["normalized_with_flags"],
    "partial_metrics_legacy": ["normalize_rows_legacy"],
    "final_metrics": ["partial_metrics"],
    "final_metrics_period_share": ["partial_metrics"],
    "owned_finals": ["final_metrics"],
    "kpi_summary": ["owned_finals"],
    "monthly_revenue_trend": ["owned_finals"],
    "region_distribution": ["owned_finals"],
    "region_percent": ["region_distribution"],
    "product_category_sales": ["owned_finals"],
    "age_distribution": ["owned_finals"],
    "gender_distribution": ["owned_finals"],
    "gender_pivot": ["gender_distribution"],
    "all_metrics_rows": ["owned_finals"],
    "kpi_exact": ["normalized_with_flags"],
    "new_and_returning_customers": ["normalized_with_flags"],
    "normalization_quality_report": ["raw_field_values", "normalized_with_flags"],
    "affected_slices": ["partial_metrics"],
    "final_metrics_incremental": ["partial_metrics"],
    "late_row_impact": ["normalized_with_flags"],
    "categories_bought_together": ["normalized_with_flags"],
    "suspicious_amounts": ["normalized_with_flags"],
    "exact_active_customers": ["normalized_with_flags"],
    "repeated_order_revenue": ["normalized_with_flags"],
    "batch_details": ["batch_columns_nested"],
    "upload_history": ["batch_columns_nested"],
    "csv_row_count": ["file_lines"],
    "dangerous_content_scan": ["file_lines"],
    "parse_csv_files": ["file_lines"],
    "sanitize_column_names": ["file_lines"],
}

# Building blocks that are not queries of their own.
_BLOCKS = {
    "raw_field_values", "normalized_with_flags", "owned_finals", "batch_columns_nested", "file_lines", "exact_active_customers",
}


def _text(name: str) -> str:
    """The statement of one file, without its leading comment lines."""
    lines = (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def _closure(name: str, seen: list[str]) -> None:
    for dep in DEPENDS_ON.get(name, []):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def sql_for(name: str) -> str:
    """One runnable statement for a query, with the queries it builds on inlined."""
    deps: list[str] = []
    _closure(name, deps)
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in deps)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"


def all_sql() -> dict[str, str]:
    """Runnable SQL of every query that has a formulation here."""
    names = sorted(p.stem for p in _HERE.glob("*.sql"))
    return {name: sql_for(name) for name in names if name not in _BLOCKS}
