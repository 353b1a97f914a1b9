"""An exact Jaccard self-join of word shingles using the pigeonhole principle (Deng, Li, Wen and Feng, VLDB 2016).

Similar sets differ in only a few shingles. If shingles are hash-partitioned into more segments than that, two similar
sets must match exactly in some segment, or be one deletion apart in several.

- ``segments``: shingle sets, size bands and segment signatures
- ``candidates``: cost-based probe selection and candidate group generation
- ``verify``: exact verification within each candidate group
- ``join``: the near-duplicate grouping and deduplication operators
"""
