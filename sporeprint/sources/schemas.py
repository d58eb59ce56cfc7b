"""Column names for the exports and field names for the species files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# The 18 occurrence columns that curation keeps, mapped from table column name to raw export header.
EXPORT_HEADERS = {
    "gbif_id": "gbifID",
    "catalog_number": "catalogNumber",
    "obs_year": "year",
    "obs_month": "month",
    "continent": "continent",
    "country_code": "countryCode",
    "state_province": "stateProvince",
    "decimal_latitude": "decimalLatitude",
    "decimal_longitude": "decimalLongitude",
    "taxon_id": "taxonID",
    "phylum": "phylum",
    "taxon_class": "class",
    "taxon_order": "order",
    "family": "family",
    "genus": "genus",
    "taxon_key": "taxonKey",
    "species_key": "speciesKey",
    "species": "species",
}
CORE_COLUMNS = tuple(EXPORT_HEADERS)
MEDIA_COLUMNS = ("gbif_id", "identifier")
LIST_COLUMNS = (*CORE_COLUMNS, "identifier", "unique_id")
TAXON_RANKS = ("phylum", "taxon_class", "taxon_order", "family", "genus", "species")

# Maps file headers to canonical column names.
HEADER_ALIASES = {header: column for column, header in EXPORT_HEADERS.items()} | {
    "uniqueID": "unique_id"
}

# Species file fields, mapped from table column name to JSON field name.
META_FIELDS = {
    "gbif_occ_id": "gbifOccID",
    "gbif_species_id": "gbifSpeciesID",
    "inat_species_id": "inatSpeciesID",
    "phylum": "phylum",
    "taxon_class": "class",
    "taxon_order": "order",
    "family": "family",
    "genus": "genus",
    "common_name": "commonName",
    "description": "desc",
}
META_ID_COLUMNS = ("gbif_occ_id", "gbif_species_id", "inat_species_id")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Sequence[str], required: Iterable[str], source: str
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the column(s) {', '.join(missing)}; it has: {', '.join(available)}"
        )
