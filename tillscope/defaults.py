"""Default business settings, used unless the caller overrides them."""

from datetime import date

# File format of the invoice exports.
INVOICE_DATE_PATTERN = "d/M/yyyy H:mm"
INVOICE_ENCODING = "ISO-8859-1"

# Reference date for computing recency.
AS_OF = date(2011, 12, 10)

# RFM feature columns, in the order every model expects.
FEATURES = ("recency", "frequency", "monetary")

# K-means hyperparameters.
SEGMENT_COUNT = 4
SEED = 1
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# Default lookup request parameters.
LOOKUP_CUSTOMER_ID = 12345
LOOKUP_ORDER_VALUE = 150.0

# Trigger interval between streaming micro-batches.
TRIGGER_INTERVAL = "5 seconds"
