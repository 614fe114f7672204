"""An n-gram language model, stored as a sharded Elias-Fano trie."""
