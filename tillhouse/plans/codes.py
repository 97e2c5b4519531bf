"""Source system status and rating codes, stored as strings to preserve leading zeros."""

REFUND_COMPLETED = "0705"

ORDER_OPEN = "1001"
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_RECEIVED = "1004"
ORDER_REFUND_REQUESTED = "1005"
ORDER_REFUNDED = "1006"

RATING_GOOD = "1201"
RATING_NEUTRAL = "1202"
RATING_BAD = "1203"

PAYMENT_SUCCEEDED = "1602"
