"""Ordinal-to-label maps of the product's stored enums, decoded as map lookups in the plan."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice payment status ordinals.
INVOICE_STATUS = {0: "NotPaid", 1: "Paid", 2: "PaidByCard", 3: "Refunded", 4: "PartialRefunded", 5: "Dispute"}
# Document e-mail delivery status ordinals.
MAIL_STATUS = {0: "Sent", 1: "InProgress", 2: "Opened", 3: "MarkedAsSent", 4: "Error"}
# How a document was sent.
SENT_METHOD = {0: "Email", 1: "Manual"}
# Estimate status ordinals.
ESTIMATE_STATUS = {0: "Unknown", 1: "Draft", 2: "Sent", 3: "Approved", 4: "Canceled", 5: "Done"}
# Card-payout onboarding status ordinals.
PAYOUT_STATUS = {0: "Unknown", 1: "InProgress", 2: "Verification", 3: "Connected", 4: "InformationIsRequired", 5: "Rejected"}
# Payment order status ordinals.
PAYMENT_STATUS = {0: "Unknown", 1: "NotStarted", 2: "IsProcessing", 3: "Succeeded", 4: "Failed"}
# Payment order entity type ordinals.
ENTITY_TYPE = {0: "Unknown", 1: "Invoice", 2: "PaymentRequest"}
# Payment order currency ordinals.
CURRENCY = {0: "USD", 8: "AUD", 27: "CAD", 40: "EUR", 46: "GBP"}
# Platform ordinals of a master's platform link.
PLATFORM = {0: "Unknown", 1: "iOS", 2: "Android", 3: "Web"}

# Plan tiers by priority, highest first.
TIER_PRIORITY = {"FsmBusiness": 6, "FsmTeam": 5, "FsmSolo": 4, "Invoicing": 3, "Premium": 2, "Plus": 1, "Unknown": 0}


def decode(col, mapping: dict) -> Column:
    """Look an ordinal up in a small literal map; unknown or NULL ordinals give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    lit_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lit_map, c.cast("int"))


def tier_priority(col) -> Column:
    """Priority of a tier name (Unknown and unlisted names rank 0)."""
    c = F.col(col) if isinstance(col, str) else col
    lit_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(TIER_PRIORITY.items())])
    return F.coalesce(F.try_element_at(lit_map, c), F.lit(0))
