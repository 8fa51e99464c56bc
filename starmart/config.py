"""Business constants shared by the cleaning jobs and the commerce rules."""

import datetime as _dt

# Reference date for ages and recency, instead of the wall clock.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Split point between the first and the second batch of two-batch loads.
DEFAULT_CUTOFF = _dt.datetime(2024, 7, 1)

# Watermark of an empty table.
EMPTY_WATERMARK = _dt.datetime(1900, 1, 1)

# Transaction fee rate per payment method.
FEE_RATES = {
    "credit_card": "0.029",
    "debit_card": "0.015",
    "paypal": "0.034",
    "apple_pay": "0.026",
    "google_pay": "0.026",
}

# Shipping cost range (low, high) per shipping method; standard ships free from 100.
SHIPPING_RANGES = {
    "standard": ("5", "15"),
    "express": ("15", "35"),
    "overnight": ("25", "50"),
    "pickup": ("0", "0"),
}
FREE_SHIPPING_METHOD = "standard"
FREE_SHIPPING_FROM = "100"
# Allowed spread of the random shipping factor.
SHIPPING_FACTOR_RANGE = ("0.5", "2.0")

# Transit days (low, high) per shipping method; pickup has no delivery.
TRANSIT_DAYS = {
    "standard": (3, 7),
    "express": (1, 3),
    "overnight": (0, 1),
}

# Sales tax applied to the discounted subtotal.
TAX_RATE = "0.08"

# Fraud score terms: per payment method, per customer segment and per amount band.
FRAUD_METHOD_TERMS = {
    "credit_card": "0.15",
    "debit_card": "0.10",
    "paypal": "0.05",
    "apple_pay": "0.05",
    "google_pay": "0.05",
}
FRAUD_SEGMENT_TERMS = {"premium": "-0.05", "occasional": "0.05"}
# (amount strictly above, term), first match wins.
FRAUD_AMOUNT_TERMS = [("1000", "0.20"), ("500", "0.10"), ("200", "0.05")]
FRAUD_RETRY_TERM = "0.05"

# Card methods settle on business days only.
CARD_METHODS = ("credit_card", "debit_card")
WALLET_METHODS = ("paypal", "apple_pay", "google_pay")

# Id and amount bounds of the record checks.
ID_BOUNDS = (1, 999_999_999)
MIN_AMOUNT = "0.01"
