"""Patient flow analytics, computed directly from stays and visits rather than from warehouse cases."""
