"""Tables kept current by Structured Streaming."""

from dimsmith.streaming.change_events import ChangeEventStream
from dimsmith.streaming.order_items import OrderItemStream, order_item_change_stream

__all__ = ["ChangeEventStream", "OrderItemStream", "order_item_change_stream"]
