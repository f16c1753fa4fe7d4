"""Writers: each takes the DataFrame of rows to store and writes them at scale.

Transforms elsewhere decide *what* is stored; these functions only write.
Writers that talk to a store open one client per partition and send rows in
batches, never one connection per row, and never collect to the driver.
"""
