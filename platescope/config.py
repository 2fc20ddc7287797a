"""Analysis parameters.

The defaults are the values the assay's analysis fixes: the dye names of the
two channels, the outlier multiplier, the droplet threshold, the conversion
factor to the international scale and the name of the negative control.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class AnalysisParams:
    # Column of the sheet that names the channel: "dye" (corrected profile)
    # or "target" (basic profile).
    channel_col: str = "dye"
    # Exact channel names: the target gene is read on FAM, the reference gene on HEX.
    target_channel: str = "FAM"
    ref_channel: str = "HEX"
    # Replicates outside mean +/- k sample standard deviations are outliers.
    k: float = 2.0
    # Wells with fewer accepted droplets are marked (advisory only).
    min_droplets: int = 12000
    # Percent ratio times this factor gives percent on the international scale.
    is_factor: float = 0.89
    # Exact sample name of the negative control.
    control: str = "Negative"
    # Column that names each export's own control, where that differs between exports; it takes the place of ``control``.
    control_col: str | None = None
    # Decimal places of ratios in the basic report.
    digits: int = 4
    # Name of the data sheet in a workbook.
    sheet: str = "Sheet"

    def with_(self, **changes) -> "AnalysisParams":
        return replace(self, **changes)


CORRECTED = AnalysisParams()
BASIC = AnalysisParams(channel_col="target")

# Version strings printed in the report footers, one per profile.
VERSION_TEXT = {
    "basic": "version: ddpcr v.3.1",
    "corrected": "ddPCR pipeline version V.04.2018.02",
}
