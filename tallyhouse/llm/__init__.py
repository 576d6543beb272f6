"""Text corpus preparation for language model training.

| Module | Purpose |
|---|---|
| `extraction` | main-content extraction from web pages |
| `url_filter` | allowlist and blocklist rules that follow redirects and canonical links |
| `language` | language identification |
| `toxicity` | toxicity scoring |
| `jaccard` | near-duplicate document clustering |
| `decontamination` | detection of benchmark items quoted in documents |
| `katz` | document probability under an n-gram model of the corpus |
| `top_k` | exact nearest-neighbor search by inner product |
| `sharding` | deterministic shuffling into shards |
| `packing` | packing tokens into fixed-length sequences |

`queries` applies each module to the tables at a storage location; see README.md in this directory
for usage. Nothing else in the library depends on this package.
"""
