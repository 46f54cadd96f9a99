"""Business rules that turn the shop's raw records into validated rows with natural keys.

Rules are listed in evaluation order. They are evaluated against raw rows only, so rejecting a
parent record never cascades to its children at this stage.
"""
