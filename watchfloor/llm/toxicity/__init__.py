"""Text deobfuscation and toxicity scoring."""
