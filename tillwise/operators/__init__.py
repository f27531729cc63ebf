"""DataFrame transformations that are independent of table names and storage paths.

DataFrame parameters follow these naming conventions:

``receipt_lines``, ``products``, ``members``, ``orders``, ``campaigns``
    the typed inputs
``lines``
    receipt lines enriched with product attributes (:func:`.lines.enrich_lines`)
``receipts``
    one row per receipt (:func:`.receipts.summarize_receipts`)
``baskets``
    distinct receipt, store, date and loyalty ID of anchor lines (:func:`.attach.get_anchor_baskets`)
``anchors``
    anchor purchases at either grain: ``baskets``, or lines (:func:`.lines.anchor_lines`)
``dining_days``
    one row per loyalty ID and date with restaurant orders (:func:`.restaurant.dining_days`)
"""
