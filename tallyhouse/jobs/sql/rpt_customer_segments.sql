-- Each customer's measures with the segment that they imply.
SELECT *, segment_of(buyer) AS segment FROM customer_rfm AS buyer
