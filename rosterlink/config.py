"""Vocabulary of the candidate-profile domain: contract columns and tokens.

The engine is generic over keys and rules; these values are the preset for
linking collected social-media profiles of election candidates to the
official candidate registry.
"""

from __future__ import annotations

# The eleven columns of a delivered profile, in delivery order.
CONTRACT_COLUMNS = (
    "district_id", "ocd_id", "district_type", "office_title", "figure_name", "nome_urna",
    "figure_id", "party_id", "url", "district_name", "party",
)

# A delivery is a profile plus the person ID it was linked to.
PERSON_ID = "nr_cpf_candidato"
DELIVERY_COLUMNS = CONTRACT_COLUMNS + (PERSON_ID,)

# The nine backlog columns: the contract without district_name and party.
BACKLOG_COLUMNS = CONTRACT_COLUMNS[:9]

# URL value a collector writes when no page was found; it loses to a real URL.
PLACEHOLDER_URL = "ne"

# Registry candidacy status values.
ELIGIBLE = "APTO"
INELIGIBLE = "INAPTO"

# Offices removed from the eligible registry: vice-governors and substitutes.
EXCLUDED_OFFICE = "VICE-GOVERNADOR"
EXCLUDED_OFFICE_PART = "SUPLENTE"

# Values of the membership flag for a delivered row.
IN_REGISTRY, NOT_IN_REGISTRY = "sim", "não"

# Name of the division table row that stands for the whole country.
COUNTRY_TITLE = "Presidente"

# Prepared registry columns, in order.
REGISTRY_COLUMNS = (
    "nr_cpf_candidato", "nr_candidato", "nm_candidato", "nm_urna_candidato", "nm_ue",
    "ds_cargo", "sg_partido", "nm_partido", "nome_ue", "nome_cargo",
)
