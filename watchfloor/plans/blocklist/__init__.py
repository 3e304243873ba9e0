"""Hash blocklist jobs: check shared hashes, add and remove entries, and maintain the list.

A hash can be blocked by three independent layers: the blocklist, the indicators from threat
feeds, and the reputation service. Only the blocklist is modified here.
"""
