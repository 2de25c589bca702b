"""The charge catalog: statute keys and the violent felony variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.config import RunConfig
from pretrial_analytics.functions import catalog_statute_key

# Assault in the second degree (PL 120.05) is violent when completed and not
# when attempted, whatever the catalog's flags say.
ASSAULT_OVERRIDE = "PL 120.05"
ATTEMPTED_ASSAULT = "PL 110/120.05"


def catalog_statute_keys(catalog: DataFrame) -> DataFrame:
    """Each catalog variant with the statute key used to meet feed codes."""
    return catalog.select(
        "mod_id", "charge_clean", catalog_statute_key(F.col("charge_clean")).alias("statute_key")
    )


def violent_catalog(catalog: DataFrame, modifiers: DataFrame, config: RunConfig) -> DataFrame:
    """Felony variants flagged violent by either flag, with their modifiers.

    Attempted assault 2nd is dropped, as are variants retired (inactive and
    last updated by ``catalog_retired_by``); a NULL active flag is kept.
    Completed assault 2nd then gets both violence flags; other flags stay as
    stored.
    """
    clean = F.col("charge_clean")
    retired = F.coalesce(
        (F.col("is_active") == F.lit(0)) & (F.col("last_updated") <= F.lit(str(config.catalog_retired_by)).cast("timestamp_ntz")),
        F.lit(False),
    )
    override = clean.startswith(ASSAULT_OVERRIDE)
    return (
        catalog.join(modifiers, on="mod_id", how="inner")
        .filter(
            (F.col("category") == F.lit("Felony"))
            & ((F.col("is_vfo") == F.lit(1)) | (F.col("is_office_violent") == F.lit(1)))
            & ~clean.startswith(ATTEMPTED_ASSAULT)
            & ~retired
        )
        .select(
            "mod_id",
            catalog_statute_key(clean).alias("statute_key"),
            "is_attempt",
            "is_smo",
            "is_hate",
            "is_terror",
            F.when(override, F.lit(1)).otherwise(F.col("is_vfo")).alias("is_vfo"),
            F.when(override, F.lit(1)).otherwise(F.col("is_office_violent")).alias("is_office_violent"),
        )
    )
