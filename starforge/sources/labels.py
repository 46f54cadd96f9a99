"""Allowed values for categorical columns. A label's 1-based position is its warehouse key."""

ORDER_STATUSES = ("Pending", "Processed", "Shipped", "Delivered", "Cancelled")
PAYMENT_METHODS = ("Credit Card", "Wallet", "Transfer")
PAYMENT_STATUSES = ("Success", "Failed", "Pending")
SHIPMENT_STATUSES = ("Preparing", "In_Transit", "Delivered", "Returned")
RETURN_STATUSES = ("Requested", "Approved", "Rejected", "Refunded")
DISCOUNT_TYPES = ("Percentage", "Fixed")

# Non-terminal statuses: a further transition is expected.
OPEN_ORDER_STATUSES = ("Pending", "Processed", "Shipped")
OPEN_PAYMENT_STATUSES = ("Pending",)
OPEN_SHIPMENT_STATUSES = ("Preparing", "In_Transit")
OPEN_RETURN_STATUSES = ("Requested", "Approved")
