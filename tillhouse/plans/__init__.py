"""The warehouse's business logic, expressed as DataFrame transformations.

Batch jobs apply these to whole tables; streaming jobs apply the same functions to the rows that a
micro-batch affects.
"""
