"""Business reports.

Reports that take a `location` run on a published warehouse or directly on a directory of polled
source tables. Reports that take a `source_dir` need detail available only in the source. In all
reports, a sale is a non-cancelled order line, and net revenue is subtotal minus allocated discount.
"""
