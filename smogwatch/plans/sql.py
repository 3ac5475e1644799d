"""Reference SQL fragments (DuckDB dialect) used to state what queries return.

The AQI is written out as a CASE chain over the same band table the engine
uses, rounding half to even and keeping every constant a double.
"""

from __future__ import annotations

from smogwatch.functions.aqi import PM25_BANDS


def aqi_case(c: str, pick_index: bool = True, bands=PM25_BANDS) -> str:
    parts = [f"CASE WHEN {c} IS NULL OR {c} < 0 THEN NULL"]
    for c_lo, c_hi, i_lo, i_hi, category in bands:
        if pick_index:
            slope = repr((i_hi - i_lo) / (c_hi - c_lo))
            then = (f"CAST(round_even(CAST({slope} AS DOUBLE) * ({c} - CAST({float(c_lo)!r} AS DOUBLE))"
                    f" + CAST({float(i_lo)!r} AS DOUBLE), 0) AS INTEGER)")
        else:
            then = "'" + category + "'"
        parts.append(f"WHEN {c} <= CAST({float(c_hi)!r} AS DOUBLE) THEN {then}")
    last = str(int(bands[-1][3])) if pick_index else "'" + bands[-1][4] + "'"
    parts.append(f"ELSE {last} END")
    return " ".join(parts)


AQI = aqi_case("value")
CATEGORY = aqi_case("value", pick_index=False)
